"""Batch and streaming keyword sentiment analytics for short, pre-scored posts."""

from moodtide.options import ReportRequest, Scope

__all__ = ["ReportRequest", "Scope"]

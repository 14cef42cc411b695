"""Shared job options and their defaults. All times are epoch milliseconds."""

from dataclasses import dataclass

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Defaults for unspecified job options. The query "." matches every post.
DEFAULT_QUERY = "."
DEFAULT_LANGUAGE = "en"
DEFAULT_START_MS = 1_500_000_000_000
DEFAULT_STOP_MS = 1_600_000_000_000
DEFAULT_WINDOW_MS = 15 * MINUTE_MS
DEFAULT_JOB_ID = "unnamed"
DEFAULT_JOB_TAG = "untagged"


class InvalidOption(ValueError):
    """Raised for an invalid job option, before any posts are read."""


def require_positive_window(window_ms: int) -> None:
    """Raise ``InvalidOption`` if the window size is not positive."""
    if window_ms <= 0:
        raise InvalidOption(f"the window size must be positive, got {window_ms} ms")


@dataclass(frozen=True)
class Scope:
    """A job's post filter: a language (None for all) and an inclusive time range."""

    language: str | None = DEFAULT_LANGUAGE
    start_ms: int = DEFAULT_START_MS
    stop_ms: int = DEFAULT_STOP_MS

    def window_count(self, window_ms: int) -> int:
        """Return the number of windows covering the range: one for a single instant, zero for a reversed range."""
        require_positive_window(window_ms)
        if self.stop_ms < self.start_ms:
            return 0
        return max(1, (self.stop_ms - self.start_ms + window_ms - 1) // window_ms)


DEFAULT_SCOPE = Scope()
ALL_LANGUAGES_SCOPE = Scope(language=None)


@dataclass(frozen=True)
class ReportRequest:
    """Parameters of an on-demand report: the query, scope, window size and labels for the stored result."""

    query: str = DEFAULT_QUERY
    scope: Scope = DEFAULT_SCOPE
    window_ms: int = DEFAULT_WINDOW_MS
    job_id: str = DEFAULT_JOB_ID
    job_tag: str = DEFAULT_JOB_TAG

    def __post_init__(self) -> None:
        require_positive_window(self.window_ms)

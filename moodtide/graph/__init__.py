"""Iterative algorithms over weighted edge tables with the columns ``src``, ``dst`` and ``weight``."""

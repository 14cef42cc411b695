"""Entry point for ``python -m moodtide`` and for ``spark-submit``."""

from moodtide.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m textsignal`` and ``spark-submit``."""

from textsignal.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for the corpus queries: ``python -m textsignal.llm --help``."""

from textsignal.cli import main
from textsignal.llm import queries

if __name__ == "__main__":
    main(runs={name: getattr(queries, name) for name in queries.__all__})

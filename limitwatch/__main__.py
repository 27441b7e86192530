"""CLI entry point for `python -m limitwatch` and spark-submit."""

from limitwatch.cli import main

if __name__ == "__main__":
    main()

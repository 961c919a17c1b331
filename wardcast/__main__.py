"""CLI entry point for ``python -m wardcast`` and ``spark-submit``."""

from wardcast.cli import main

if __name__ == "__main__":
    main()

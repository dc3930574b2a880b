"""CLI entry point for ``python -m podiumcast`` and ``spark-submit``."""

from podiumcast.cli import main

if __name__ == "__main__":
    main()

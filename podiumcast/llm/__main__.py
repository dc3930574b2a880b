"""CLI entry point for the corpus jobs: ``python -m podiumcast.llm``."""

from podiumcast.cli import main
from podiumcast.llm import queries

if __name__ == "__main__":
    main(modules=[queries])

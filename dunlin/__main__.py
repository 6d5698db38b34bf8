"""CLI entry point for ``python -m dunlin`` and ``spark-submit``."""

from dunlin.cli import main

if __name__ == "__main__":
    main()

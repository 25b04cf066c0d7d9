"""CLI entry point for ``python -m countylens`` and ``spark-submit``."""

from countylens.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point. Run with ``python -m stintwise`` or pass this file to ``spark-submit``."""

from stintwise.cli import main

if __name__ == "__main__":
    main()

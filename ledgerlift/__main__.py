"""CLI entry point. Run ``python -m ledgerlift`` or pass this file to ``spark-submit``."""

from ledgerlift.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point: run ``python -m askcast --help``, or pass this file to ``spark-submit``."""

from askcast.cli import main

if __name__ == "__main__":
    main()

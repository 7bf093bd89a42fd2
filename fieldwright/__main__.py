"""CLI entry point for `python -m fieldwright` and `spark-submit`."""

from fieldwright.cli import main

if __name__ == "__main__":
    main()

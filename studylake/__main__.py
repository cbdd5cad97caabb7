"""CLI entry point for `python -m studylake` and `spark-submit`."""

from studylake.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for `python -m studylake.llm` and `spark-submit`."""

from studylake.llm.cli import main

if __name__ == "__main__":
    main()

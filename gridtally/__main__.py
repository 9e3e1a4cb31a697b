"""CLI entry point. Run `python -m gridtally`, or pass this file to `spark-submit`."""

from gridtally.cli import main

if __name__ == "__main__":
    main()

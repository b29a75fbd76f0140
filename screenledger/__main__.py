"""CLI entry point for `python -m screenledger` and `spark-submit`."""

from screenledger.cli import main

if __name__ == "__main__":
    main()

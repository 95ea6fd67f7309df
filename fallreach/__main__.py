"""CLI entry point for `python -m fallreach` and `spark-submit`."""

from fallreach.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m plantwatch` and `spark-submit`."""

from plantwatch.cli import main

if __name__ == "__main__":
    main()

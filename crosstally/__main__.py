"""Entry point for `python -m crosstally` and `spark-submit`."""

from crosstally.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m rentlake` and for spark-submit."""

from rentlake.cli import main

if __name__ == "__main__":
    main()

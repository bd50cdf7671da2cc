"""CLI entry point for `python -m epipanel` and `spark-submit`."""

import sys

from epipanel.cli import main

if __name__ == "__main__":
    sys.exit(main())

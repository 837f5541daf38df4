"""Entry point for `python -m siteatlas` and `spark-submit`."""

import sys

from siteatlas.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for `python -m tallyshelf` and spark-submit."""

import sys

from tallyshelf.cli import main

if __name__ == "__main__":
    sys.exit(main())

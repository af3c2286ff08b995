"""CLI entry point: run `python -m feedweir`, or pass this file to spark-submit."""

import sys

from feedweir.cli import main

if __name__ == "__main__":
    sys.exit(main())

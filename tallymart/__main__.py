"""CLI entry point for ``python -m tallymart`` and ``spark-submit``."""

import sys

from tallymart.cli import main

if __name__ == "__main__":
    sys.exit(main())

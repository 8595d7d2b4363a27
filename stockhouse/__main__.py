"""CLI entry point for ``python -m stockhouse`` and ``spark-submit``."""

import sys

from stockhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())

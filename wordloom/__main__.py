"""CLI entry point for ``python -m wordloom`` and ``spark-submit``."""

import sys

from wordloom.cli import main

if __name__ == "__main__":
    sys.exit(main())

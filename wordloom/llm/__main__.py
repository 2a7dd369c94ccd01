"""CLI entry point for ``python -m wordloom.llm`` and ``spark-submit``."""

import sys

from wordloom.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

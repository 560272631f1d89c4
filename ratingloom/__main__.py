"""Entry point for ``python -m ratingloom`` and ``spark-submit``."""

import sys

from ratingloom.cli import main

if __name__ == "__main__":
    sys.exit(main())

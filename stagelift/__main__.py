"""Entry point for ``python -m stagelift`` and ``spark-submit``."""

import sys

from stagelift.cli import main

if __name__ == "__main__":
    sys.exit(main())

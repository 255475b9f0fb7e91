"""Entry point for ``python -m marketstrata`` and ``spark-submit``."""

import sys

from marketstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())

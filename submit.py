"""Entry point for spark-submit. Accepts the same commands as ``python -m photomill``."""

import sys

from photomill.cli import main

if __name__ == "__main__":
    sys.exit(main())

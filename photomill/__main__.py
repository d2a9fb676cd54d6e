"""CLI entry point for ``python -m photomill``."""

import sys

from photomill.cli import main

sys.exit(main())

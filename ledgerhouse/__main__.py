"""CLI entry point: `python -m ledgerhouse --help`. This file can also be passed to spark-submit."""

import sys

from ledgerhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())

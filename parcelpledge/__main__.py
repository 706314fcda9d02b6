"""CLI entry point. Run ``python -m parcelpledge`` or pass this file to spark-submit."""

import sys

from parcelpledge.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for ``python -m rainledger`` and ``spark-submit``."""

import sys

from rainledger.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m cardledger`` and for ``spark-submit``."""

import sys

from cardledger.cli import main

if __name__ == "__main__":
    sys.exit(main())

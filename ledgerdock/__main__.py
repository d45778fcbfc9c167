"""Entry point for ``python -m ledgerdock`` and ``spark-submit``."""

import sys

from ledgerdock.cli import main

if __name__ == "__main__":
    sys.exit(main())

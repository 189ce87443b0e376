"""Entry point for ``python -m spoolwatch`` and for ``spark-submit``."""

import sys

from spoolwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())

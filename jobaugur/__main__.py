"""Entry point for ``python -m jobaugur`` and for ``spark-submit``."""

import sys

from jobaugur.cli import main

if __name__ == "__main__":
    sys.exit(main())

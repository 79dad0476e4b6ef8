"""Run with ``python -m terracelake`` or pass this file to ``spark-submit``."""

import sys

from terracelake.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point. Run ``python -m flowwarden`` or pass this file to ``spark-submit``."""

import sys

from flowwarden.cli import main

if __name__ == "__main__":
    sys.exit(main())

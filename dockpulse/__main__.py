"""CLI entry point for ``python -m dockpulse`` and ``spark-submit``."""

import sys

from dockpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())

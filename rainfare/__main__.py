"""CLI entry point for ``python -m rainfare`` or ``spark-submit rainfare/__main__.py``."""

import sys

from rainfare.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point. See `python -m rosterfeed --help`."""

import sys

from rosterfeed.cli import main

if __name__ == "__main__":
    sys.exit(main())

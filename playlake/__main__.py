"""Entry point for `python -m playlake` and for spark-submit."""

import sys

from playlake.cli import main

if __name__ == "__main__":
    sys.exit(main())

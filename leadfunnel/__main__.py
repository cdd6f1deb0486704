"""Entry point for `python -m leadfunnel` and for spark-submit."""

import sys

from leadfunnel.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m firmledger``."""

import sys

from firmledger.cli import main

if __name__ == "__main__":
    sys.exit(main())

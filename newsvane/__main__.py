"""Entry point for ``python -m newsvane`` and ``spark-submit newsvane/__main__.py``."""

import sys

from newsvane.cli import main

if __name__ == "__main__":
    sys.exit(main())

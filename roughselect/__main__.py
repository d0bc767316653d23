"""Entry point for ``python -m roughselect`` and ``spark-submit``."""

import sys

from roughselect.cli import main

if __name__ == "__main__":
    sys.exit(main())

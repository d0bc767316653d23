"""Entry point for running a named job with ``python -m roughselect.jobs`` or ``spark-submit``."""

import sys

from roughselect.jobs.catalog import main

if __name__ == "__main__":
    sys.exit(main())

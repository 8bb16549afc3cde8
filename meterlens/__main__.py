"""Run a job: `python -m meterlens --help`."""

import sys

from meterlens.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for `python -m skyledger` and `spark-submit skyledger/__main__.py`."""

import sys

from skyledger.cli.main import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m idweave`` and ``spark-submit``."""

import sys

from idweave.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point: ``python -m idweave.llm <job> --input <folder> --output <folder>``."""

import sys

from idweave.cli import main
from idweave.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs={name: getattr(jobs, name) for name in jobs.__all__}))

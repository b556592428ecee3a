"""CLI entry point for the corpus jobs: ``python -m tilth.llm JOB --data-dir DIR [job options]``."""

import sys

from tilth.cli import main
from tilth.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))

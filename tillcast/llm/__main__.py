"""CLI entry point for corpus jobs: `python -m tillcast.llm JOB INPUT OUTPUT [options]`."""

import sys

from tillcast.catalog import discover_jobs
from tillcast.cli import main
from tillcast.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))

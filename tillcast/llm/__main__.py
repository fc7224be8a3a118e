"""Command-line interface for corpus jobs: ``python -m tillcast.llm JOB DATA_DIR [options]``."""

from tillcast.cli import find_module_jobs, main
from tillcast.llm import queries

if __name__ == "__main__":
    main(jobs=find_module_jobs(queries))

"""``python -m tablewash.llm list`` and ``python -m tablewash.llm run JOB IN OUT``."""

import sys

from tablewash.cli import get_module_jobs, main
from tablewash.llm import jobs

if __name__ == "__main__":
    sys.exit(main(available=get_module_jobs(jobs)))

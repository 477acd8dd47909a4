"""Run a corpus job with ``python -m shelfcast.llm``."""

from shelfcast.cli import main
from shelfcast.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)

"""Entry point for corpus jobs, run as ``python -m weekbook.llm JOB DATA`` or ``spark-submit``."""

from weekbook.cli import main
from weekbook.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)

"""Run a corpus job: ``python -m terracelake.llm JOB SOURCE_DIR``."""

import sys

from terracelake.cli import main
from terracelake.llm import jobs

JOBS = (
    jobs.archived_pages,
    jobs.benchmark_contamination,
    jobs.document_fingerprints,
    jobs.duplicate_groups,
    jobs.mixed_documents,
    jobs.packed_sequences,
    jobs.page_texts,
    jobs.secret_findings,
    jobs.toxicity_scores,
    jobs.url_verdicts,
)

if __name__ == "__main__":
    sys.exit(main(offered={job.__name__: job for job in JOBS}))

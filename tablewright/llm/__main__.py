"""Command-line entry point for the corpus reports: ``python -m tablewright.llm REPORT --data-dir FOLDER``."""

from tablewright.cli import index_by_command, main
from tablewright.llm import queries

REPORTS = index_by_command(
    queries.batch_plan,
    queries.near_duplicate_classes,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.stored_tokens,
    queries.main_texts,
)

if __name__ == "__main__":
    main(jobs=REPORTS)

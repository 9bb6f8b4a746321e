"""Run a corpus report from the command line: ``python -m tablewright.llm JOB DATA_DIR``."""

from tablewright.__main__ import main
from tablewright.llm import queries

REPORTS = (
    queries.quality_verdicts,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.source_mix,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.token_counts,
    queries.formatted_chats,
    queries.document_fingerprints,
    queries.damaged_records,
    queries.page_articles,
    queries.spelling_variants,
    queries.verified_copy,
)

if __name__ == "__main__":
    main(offered={report.__name__: report for report in REPORTS})

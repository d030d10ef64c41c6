"""CLI for the corpus jobs: `python -m tidemark.llm JOB --input-dir DIR --save DIR [options]`."""

from tidemark.llm import jobs

JOBS = (
    jobs.aligned_tokens,
    jobs.archived_pages,
    jobs.benchmark_leaks,
    jobs.encoded_pieces,
    jobs.formatted_chats,
    jobs.near_duplicates,
    jobs.packed_pieces,
    jobs.predicted_languages,
    jobs.quality_verdicts,
    jobs.repeated_lines,
    jobs.repeated_substrings,
    jobs.resampled_documents,
    jobs.secret_findings,
)

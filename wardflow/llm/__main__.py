"""CLI for corpus jobs: `python -m wardflow.llm JOB --data-dir DIR [options]`."""

from collections.abc import Sequence

from wardflow.cli import main
from wardflow.llm import jobs

CORPUS_JOBS = (
    jobs.sentence_token_counts,
    jobs.benchmark_contamination,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.quality_scores,
    jobs.near_duplicate_classes,
    jobs.without_repeated_passages,
    jobs.repeated_substring_report,
    jobs.similar_embeddings,
    jobs.bpe_round_trip,
    jobs.infilling_round_trip,
    jobs.repaired_conversations,
    jobs.token_file_checksums,
)


def run_corpus_job(argv: Sequence[str] | None = None) -> None:
    """Run the selected corpus job, then write its result to Parquet or print the first rows."""
    main(argv, {job.__name__: job for job in CORPUS_JOBS})


if __name__ == "__main__":
    run_corpus_job()

"""Command-line entry point: ``python -m riskloom.llm JOB DATA_DIR [--option VALUE ...]``."""

from riskloom.cli import main
from riskloom.llm import queries

JOBS = (
    queries.quality_grades,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.mixture_rates,
    queries.maximal_chats,
    queries.token_round_trip,
    queries.packed_sequences,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})

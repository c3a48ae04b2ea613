"""Run one corpus job and save its result: ``python -m martwright.llm JOB CORPUS OUTPUT``."""

import argparse
from collections.abc import Sequence

from martwright.llm import queries
from martwright.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_scores,
        queries.near_duplicate_texts,
        queries.near_duplicate_vectors,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.secret_findings,
        queries.license_findings,
        queries.token_stream,
        queries.packed_sequences,
        queries.training_sequences,
        queries.document_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to Parquet."""
    parser = argparse.ArgumentParser(
        "martwright.llm", formatter_class=argparse.RawTextHelpFormatter
    )
    job_help = "\n".join(
        f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help=job_help)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

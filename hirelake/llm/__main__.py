"""Apply one corpus operator, with its production settings, to a folder of tables."""

import argparse
from collections.abc import Sequence

from hirelake.llm import queries
from hirelake.session import build_session

JOBS = {
    "quality": queries.document_quality,
    "urls": queries.url_verdicts,
    "batches": queries.length_bucket_batches,
    "padded-batches": queries.padded_batches,
    "neighbours": queries.nearest_vectors,
    "toxicity": queries.toxicity_scores,
    "duplicates": queries.duplicate_classes,
    "mix": queries.source_mix,
    "chat": queries.chat_segments,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    if args.job == "totals":
        totals = queries.update_token_totals(
            spark, args.state, args.batch, args.added, args.removed
        )
        if args.output:
            totals.write.parquet(args.output)
    elif args.job == "records":
        queries.write_token_records(spark, args.input, args.output)
    else:
        JOBS[args.job](spark, args.input).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m hirelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job_fn in {**JOBS, "records": queries.write_token_records}.items():
        job_parser = subparsers.add_parser(name, help=job_fn.__doc__)
        job_parser.add_argument(
            "--input", required=True, help="folder with the corpus tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    totals_parser = subparsers.add_parser(
        "totals", help="Keep token totals current as documents come, change and go."
    )
    totals_parser.add_argument(
        "--state", required=True, help="folder in which the totals are kept"
    )
    totals_parser.add_argument(
        "--batch",
        required=True,
        help="a name for these changes; they count once, however often sent",
    )
    totals_parser.add_argument(
        "--added", help="folder whose documents are new, or new versions"
    )
    totals_parser.add_argument(
        "--removed", help="folder whose documents are deleted, or superseded versions"
    )
    totals_parser.add_argument(
        "--output", help="new folder for a copy of the totals after these changes"
    )
    for job_parser in subparsers.choices.values():
        job_parser.add_argument(
            "--master", help="the Spark master, when not started by spark-submit"
        )
    return parser


if __name__ == "__main__":
    main()

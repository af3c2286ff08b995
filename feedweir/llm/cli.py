"""Run a corpus job over a folder of tables, and write its whole result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feedweir.llm import queries
from feedweir.session import get_session
from feedweir.sources.files import Folder

Job = Callable[..., DataFrame]


def add_job_arguments(parser: ArgumentParser, job: Job) -> ArgumentParser:
    """Have `parser` take the two folders of a job, which is a function of (spark, data_dir)."""
    parser.add_argument("data_dir", help="a folder with one <table>.parquet per table")
    parser.add_argument("output", help="the folder to write; it must not exist yet")
    parser.set_defaults(job=job)
    return parser


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m feedweir.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(job: Job) -> ArgumentParser:
        purpose = job.__doc__.partition("\n")[0]
        return add_job_arguments(
            commands.add_parser(job.__name__, help=purpose, description=purpose), job
        )

    add(queries.url_verdicts)
    add(queries.page_main_texts)
    add(queries.document_languages)
    add(queries.document_quality)
    add(queries.toxicity_scores)
    add(queries.near_duplicate_groups)
    add(queries.document_fingerprints)
    add(queries.secret_findings).add_argument(
        "--ledger-dir", help="a ledger to keep between scans"
    )
    add(queries.source_mix)
    add(queries.token_round_trips).add_argument(
        "--tokenizer-file", help="a tokenizer's JSON file"
    )
    return parser


def write_result(job: Job, data_dir: str, output: str, **options: str | None) -> None:
    """Write what `job` returns. An existing `output` is refused before any work is done."""
    spark = get_session()
    if Folder(spark, output).has(""):
        raise SystemExit(f"feedweir: {output} exists already")
    job(spark, data_dir, **options).write.parquet(output)
    print(f"Wrote {spark.read.parquet(output).count()} rows to {output}")


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> None:
    write_result(**vars((parser or build_parser()).parse_args(argv)))

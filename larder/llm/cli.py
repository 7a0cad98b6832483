"""Run a corpus job from the command line: ``python -m larder.llm --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.errors import LarderError
from larder.llm import queries
from larder.session import build_session
from larder.storage.store import Store

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, str], DataFrame]

JOBS = (
    queries.quality_rules,
    queries.feistel_pseudonyms,
    queries.simhash_groups,
    queries.shingle_groups,
    queries.merkle_trees,
    queries.source_divergence,
    queries.toxicity_scores,
    queries.pseudo_likelihood_scores,
    queries.pivotal_mixture,
    queries.stratified_shards,
    queries.binary_packing,
    queries.coded_token_files,
    queries.vector_codes,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> int:
    """Run one of ``jobs`` and commit its ``result``. Returns 0 on success and 1 on failure."""
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="where each run adds its results"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        with Store(spark, args.output).commit() as commit:
            writes_files = "folder" in inspect.signature(args.job).parameters
            options = {"folder": f"{commit.path}/files"} if writes_files else {}
            commit.write("result", args.job(spark, args.input, **options))
    except LarderError as error:
        logger.error("%s", error)
        return 1
    return 0

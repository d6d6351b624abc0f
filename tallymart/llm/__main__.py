"""Run one corpus report: ``python -m tallymart.llm REPORT CORPUS OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallymart.llm import queries
from tallymart.session import new_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.top_inner_products,
        queries.approximate_neighbours,
        queries.document_languages,
        queries.duplicate_classes,
        queries.token_budgets,
        queries.repeated_passages,
        queries.url_verdicts,
        queries.packed_pieces,
        queries.language_model_scores,
        queries.encoding_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallymart.llm", description="Run one corpus report."
    )
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "corpus", help="folder with documents, embeddings and pages as Parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or new_session().getOrCreate()
    REPORTS[args.report](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""The command line. A command ends with status 1 if its job failed or was refused."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart import models, quality, reports, streaming
from tallymart.jobs import (
    audit,
    deployment,
    dimensions,
    exports,
    fact,
    incremental,
    load,
    staging,
    views,
)
from tallymart.models.orders import score_orders
from tallymart.operators.constraints import ConstraintViolation
from tallymart.schema.tables import (
    FACT,
    STATIC_DIMENSIONS,
    FOREIGN_KEYS,
    STAGING,
    STAR_SCHEMA_TABLES,
)
from tallymart.session import materialize, new_session
from tallymart.sources.jdbc import DEFAULT_BATCH_SIZE, Database
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse

log = logging.getLogger("tallymart")

REPORTS = {
    name: getattr(package, name)
    for package in (reports, quality, models)
    for name in package.__all__
}
STREAMS = {
    name.removeprefix("start_"): getattr(streaming, name)
    for name in streaming.__all__
    if name.startswith("start_")
}
TABLES = {table.name: table for table in (*STAGING, *STAR_SCHEMA_TABLES)}


class Options(argparse.Namespace):
    """The parsed arguments, and the folders they name."""

    spark: SparkSession

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.source, dict(self.extract), self.one_line)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.target, self.prefix)


def run_load(options: Options) -> DataFrame:
    """run the whole load, from extracts to published views"""
    load.load_warehouse(
        options.landing, options.warehouse, options.strict, options.resume
    )
    return load.table_counts(options.warehouse)


def run_init(options: Options) -> DataFrame:
    """recreate the layers, with only the fixed dimensions and the unknown members"""
    load.init_warehouse(options.warehouse)
    return load.table_counts(options.warehouse, STATIC_DIMENSIONS)


def run_dimensions(options: Options) -> DataFrame:
    """load the customer, seller, product and geography dimensions"""
    dimensions.load_dimensions(options.landing, options.warehouse, options.strict)
    return dimensions.dimension_report(options.warehouse)


def run_translate(options: Options) -> None:
    """add English category names to the stored products"""
    dimensions.translate_products(options.landing, options.warehouse)


def run_staging(options: Options) -> DataFrame:
    """reload the four staging tables"""
    staging.load_staging(options.landing, options.warehouse, options.strict)
    return staging.staging_report(options.warehouse)


def run_fact(options: Options) -> DataFrame:
    """rebuild the fact from the stored staging tables and dimensions"""
    fact.rebuild_fact(options.warehouse, options.strict, options.cluster_by)
    return load.table_counts(options.warehouse, [FACT])


def run_month(options: Options) -> DataFrame:
    """rebuild one purchase month of the fact"""
    fact.reload_month(options.warehouse, options.month)
    return load.table_counts(options.warehouse, [FACT])


def run_views(options: Options) -> DataFrame:
    """publish the five business views"""
    views.publish_views(options.warehouse)
    return views.view_counts(options.warehouse)


def run_refresh(options: Options) -> DataFrame:
    """apply the change feeds and new postal prefixes to the stored star"""
    incremental.refresh_warehouse(options.landing, options.warehouse)
    return load.table_counts(options.warehouse)


def run_audit(options: Options) -> DataFrame:
    """account for every extracted item in the fact and the views, and fail on a difference"""
    totals = materialize(audit.audit_totals(options.landing, options.warehouse))
    audit.assert_totals_match(totals)
    return totals.orderBy("target", "outcome")


def run_stream(options: Options) -> None:
    """catch a stream up, or keep it running"""
    STREAMS[options.name](
        options.landing, options.warehouse, options.every
    ).awaitTermination()


def run_report(options: Options) -> DataFrame:
    """run a report, check or model on a warehouse or a folder of extracts"""
    destination = {"target": options.store} if options.store else {}
    return REPORTS[options.name](options.spark, options.folder, **destination)


def run_score(options: Options) -> DataFrame:
    """apply a stored order model to recent orders"""
    return score_orders(options.spark, options.folder, options.model, options.since)


def run_sql(options: Options) -> DataFrame:
    """query the layers stg, dw and bi"""
    for table in STAGING:
        options.warehouse.register(table)
    views.publish_views(options.warehouse)
    return options.spark.sql(options.query)


def run_flatten(options: Options) -> DataFrame:
    """write the star as one flat dataset"""
    exports.export_flat_sales(options.warehouse)
    return load.table_counts(options.warehouse, [exports.FLAT_SALES])


def run_export(options: Options) -> DataFrame:
    """copy the star and its views into a relational database"""
    password = os.environ[options.password_from] if options.password_from else None
    database = Database(
        options.url, options.user, password, options.prefix, dict(options.jdbc)
    )
    deployment.export_star(options.warehouse, database, options.batch_size)
    return deployment.exported_totals(options.warehouse, database)


def run_compact(options: Options) -> None:
    """rewrite a table without its patches and small files"""
    options.warehouse.compact(TABLES[options.table])


def run_superseded(options: Options) -> None:
    """print the folders that no table uses any more"""
    for path in options.warehouse.superseded():
        print(path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymart", description="A marketplace sales warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    pairs = {"action": "append", "default": [], "type": lambda text: text.split("=", 1)}

    shared_arguments = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    stream, source, target, strict, result = shared_arguments
    stream.add_argument("name", choices=STREAMS)
    source.add_argument("source", help="folder of extracts")
    source.add_argument(
        "--extract", metavar="NAME=PATH", help="an extract elsewhere", **pairs
    )
    source.add_argument(
        "--one-line", action="store_true", help="only reviews span CSV lines"
    )
    target.add_argument("target", help="folder of the warehouse")
    target.add_argument(
        "--prefix", default="", help="put before the layers' names in SQL"
    )
    strict.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )
    result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    result.add_argument("--show", type=int, default=50, help="rows to print otherwise")

    def command(run: Callable, *shared: argparse.ArgumentParser) -> Callable:
        name = run.__name__.removeprefix("run_")
        subparser = commands.add_parser(
            name, help=run.__doc__, parents=[*shared, result]
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    add = command(run_load, source, target, strict)
    add(
        "--resume",
        action="store_true",
        help="skip the steps that the last load finished",
    )
    command(run_init, target)
    command(run_dimensions, source, target, strict)
    command(run_translate, source, target)
    command(run_staging, source, target, strict)
    add = command(run_fact, target, strict)
    add(
        "--cluster-by",
        choices=FOREIGN_KEYS,
        metavar="KEY",
        help="sort the files by this key",
    )
    add = command(run_month, target)
    add("month", type=int, help="as yyyyMM")
    command(run_views, target)
    command(run_refresh, source, target)
    command(run_audit, source, target)
    add = command(run_stream, stream, source, target)
    add("--every", help="keep running with a batch this often, for example '5 minutes'")
    add = command(run_report)
    add("name", choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s")
    add("folder")
    add("--store", help="where a report that stores a summary or model should keep it")
    add = command(run_score)
    add("model", help="the folder given to a predict report as --store")
    add("folder")
    add("since", type=date.fromisoformat, help="the first purchase date to score")
    add = command(run_sql, target)
    add("query")
    command(run_flatten, target)
    add = command(run_export, target)
    add("url", help="JDBC URL")
    add("--user")
    add(
        "--password-from",
        metavar="VARIABLE",
        help="environment variable with the password",
    )
    add("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    add(
        "--jdbc",
        metavar="OPTION=VALUE",
        help="any other option of Spark's JDBC source",
        **pairs,
    )
    add = command(run_compact, target)
    add("table", choices=TABLES)
    command(run_superseded, target)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments, Options())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options.spark = SparkSession.getActiveSession() or new_session().getOrCreate()
    try:
        result = options.run(options)
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(options.show, truncate=False)
    except (ConstraintViolation, FileNotFoundError) as refusal:
        log.error("%s", refusal)
        return 1
    except Exception:
        log.exception("the job failed")
        return 1
    return 0

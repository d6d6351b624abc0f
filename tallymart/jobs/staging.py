"""Reload the staging tables, which store the transaction extracts as trimmed strings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymart.jobs.intake import report_parse_errors, drop_ragged_rows
from tallymart.operators.joins import union_all
from tallymart.schema.tables import STAGING, StagingTable
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse


def stage(
    landing: Landing, warehouse: Warehouse, table: StagingTable, strict: bool = False
) -> None:
    """Overwrite a staging table with its extract, keeping malformed values and duplicate rows.

    CSV rows with the wrong number of fields are quarantined, or fail the load if ``strict``.
    """
    df = landing.read(table.extract, flaws=True)
    with warehouse.draft() as draft:
        draft.replace(table, df)
        # Ragged rows are rare, so check the written table to avoid parsing the input twice.
        written_df = draft.read(table, hidden=True).select(df.columns)
        if report_parse_errors(draft, table.extract, written_df, strict):
            draft.replace(table, drop_ragged_rows(written_df))


def load_staging(landing: Landing, warehouse: Warehouse, strict: bool = False) -> None:
    """Reload the four staging tables. If one fails, none is changed."""
    with warehouse.draft() as draft:
        for table in STAGING:
            stage(landing, draft, table, strict)


def staging_report(warehouse: Warehouse) -> DataFrame:
    """Count the rows and null values in each staging table."""

    def profile_table(table: StagingTable) -> DataFrame:
        non_null_count_sql = " + ".join(f"count({name})" for name in table.columns)
        return warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"{len(table.columns)} * count(*) - ({non_null_count_sql}) AS null_values",
        )

    return union_all(map(profile_table, STAGING))

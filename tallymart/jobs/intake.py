"""Handle CSV parse errors (ragged rows, malformed numbers) before business rules are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, inline, isnotnull

from tallymart.operators.constraints import require_empty
from tallymart.schema.extracts import PARSE_ERRORS, Extract
from tallymart.schema.tables import Table
from tallymart.sources.warehouse import Warehouse

_PARSE_ERROR_COLUMNS = {
    "column_name": "string",
    "bad_value": "string",
    "row_count": "bigint",
}


def parse_errors_table(extract: Extract) -> Table:
    """Return the table for an extract's parse errors. Ragged rows have a null ``column_name``."""
    return Table("quarantine", f"{extract.name}_flaws", _PARSE_ERROR_COLUMNS)


def report_parse_errors(
    warehouse: Warehouse, extract: Extract, df: DataFrame, strict: bool
) -> bool:
    """Quarantine the parse errors recorded in ``df``, or raise if ``strict``. Return True if any."""
    if PARSE_ERRORS not in df.columns or not df.filter(isnotnull(PARSE_ERRORS)).count():
        if warehouse.has_data(parse_errors_table(extract)):
            warehouse.clear(parse_errors_table(extract))
        return False
    errors = df.select(inline(PARSE_ERRORS))
    if strict:
        require_empty(errors, f"{extract.name} has ragged rows or malformed numbers")
    error_counts = errors.groupBy(errors.columns).agg(count("*").alias("row_count"))
    warehouse.replace(parse_errors_table(extract), error_counts)
    return True


def drop_ragged_rows(df: DataFrame) -> DataFrame:
    """Drop rows with the wrong number of fields, then drop the parse errors column."""
    if PARSE_ERRORS not in df.columns:
        return df
    return df.filter(
        f"{PARSE_ERRORS} IS NULL OR {PARSE_ERRORS}[0].column_name IS NOT NULL"
    ).drop(PARSE_ERRORS)

"""Build small DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], columns: Mapping[str, str]
) -> DataFrame:
    """Build a DataFrame from a SQL ``VALUES`` clause.

    Inlining the rows avoids a Python worker and gives the planner a known size.
    """
    values = ", ".join(f"({', '.join(map(sql_text, row))})" for row in rows)
    casts = ", ".join(
        f"cast({name} AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return spark.sql(
        f"SELECT {casts} FROM VALUES {values} AS rows ({', '.join(columns)})"
    )


def sql_text(value: object) -> str:
    """Format a value as an escaped SQL string literal, or ``NULL`` for ``None``."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

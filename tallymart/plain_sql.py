"""Reference implementations of each query in plain DuckDB SQL over the raw tables.

The statements are stored in the ``sql`` directory of each query's package. They are not optimized
for scale and share no code with the Spark plans, so they serve as both test oracles and a concise
specification.
"""

from __future__ import annotations

from importlib.resources import files


def build_query_sql(package: str, query_name: str) -> str:
    """Return the complete SQL statement for the named query in ``package``."""
    return prepend_shared_ctes(
        files(package).joinpath(f"sql/{query_name}.sql").read_text("utf-8")
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that define the cleaned tables, dimensions and facts."""
    shared_ctes = (
        files("tallymart.plans").joinpath("sql/marketplace.sql").read_text("utf-8")
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{query}\n)"

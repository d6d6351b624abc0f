"""Compare reports and quality checks with reference SQL on sample, edge-case, empty and stored data."""

import re

import pytest

from tallymart import quality, reports
from tests.support import assert_matches_sql, list_sql_queries

QUERIES = {
    name: package
    for package in (reports, quality)
    for name in list_sql_queries(package.__name__)
}

# These queries read source rows that are not stored in the warehouse.
QUERIES_REQUIRING_EXTRACTS = {
    "canonical_city_names",
    "check_code_domains",
    "check_missing_values",
    "check_source_references",
    "check_unique_keys",
    "check_value_bounds",
    "check_value_formats",
    "customer_identity_groups",
    "dim_product_enriched",
    "restate_category_revenue",
}


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_on_extracts_matches_sql_without_cross_joins_or_python_udfs(
    spark, request, capsys, name, data
):
    folder = request.getfixturevalue(data)
    package = QUERIES[name]
    result_df = getattr(package, name)(spark, folder)
    assert_matches_sql(result_df, folder, package.__name__, name)
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )


def test_categories_are_sorted_by_revenue_desc_nulls_first(spark, odd):
    categories = [
        row.categoria for row in reports.revenue_by_category(spark, odd).collect()
    ]
    assert categories == ["pipas", "velas", None, "redes", "VELAS"]


@pytest.mark.parametrize(
    ("report", "column", "falling"),
    [
        (reports.orders_freight_by_state, "qtd_pedidos", True),
        (reports.monthly_sales, "mes_referencia", False),
        (reports.review_vs_delivery, "nota", False),
    ],
)
def test_views_are_sorted(spark, sample, report, column, falling):
    values = [row[column] for row in report(spark, sample).collect()]
    assert values == sorted(values, reverse=falling)


def test_review_is_counted_once_per_order_item(spark, odd):
    scores = {row.nota: row for row in reports.review_vs_delivery(spark, odd).collect()}
    assert (scores[2].qtd_avaliacoes, scores[2].pct_atraso) == (3, 100)

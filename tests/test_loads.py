"""Tests for star schema loads: table contents, rejected rows and failure handling."""

import pytest
from tallymart.jobs import audit
from tallymart.operators.constraints import ConstraintViolation
from tallymart.schema.tables import FACT
from tests.odd_rows import items
from tests.support import (
    assert_matches_sql,
)

JOBS = "tallymart.jobs"


@pytest.mark.parametrize("data", ["sample", "empty"])
@pytest.mark.parametrize("query", [audit.audit_warehouse_totals])
def test_fact_table_audit_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), data_dir, JOBS, query.__name__)

"""Every query with reference SQL returns the same rows as that SQL, run in
DuckDB over the same tables: the smallest tables and the odd ones (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from comparing import duck, rows_equal, sf_dir, spark_rows
from meteoscope.plans import reference_sql
from meteoscope.plans.catalog import QUERIES

NAMES = reference_sql.available()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, folder):
    path = sf_dir(folder)
    df = QUERIES[name](spark, path)
    cols, expected = duck(reference_sql.load(name), path)
    assert df.columns == cols
    rows_equal(spark_rows(df), expected)

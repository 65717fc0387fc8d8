"""Every report with reference SQL equals its DuckDB statement, on the regular and the odd tables."""

import pytest

from tests.helpers import assert_same, data_dir, duck, duck_rows, spark_rows
from wanderlens.plans import checkins, exports, loading, posts
from wanderlens.plans.reference_sql import reference_sql

REPORTS = {}
for module in (checkins, exports, loading, posts):
    for name in reference_sql():
        if hasattr(module, name):
            REPORTS[name] = getattr(module, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    cols, got = spark_rows(REPORTS[name](spark, folder))
    dcols, want = duck_rows(duck(folder), reference_sql()[name])
    assert cols == dcols
    assert_same(got, want, cols)

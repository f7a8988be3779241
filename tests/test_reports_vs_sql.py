"""Every report with reference SQL returns exactly what the SQL returns."""

import pytest

from popframe.plans import reference_sql, reports
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

PUBLISHED_REPORTS = [n for n in reference_sql.names() if hasattr(reports, n)]


@pytest.mark.parametrize("name", PUBLISHED_REPORTS)
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, tables, name):
    table_dir = request.getfixturevalue(tables)
    df = getattr(reports, name)(spark, table_dir)
    expected = rows_of_duck(duck(table_dir), reference_sql.load(name))
    got = rows_of_spark(df)
    assert_same(got, expected)

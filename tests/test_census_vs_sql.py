"""Raw-file jobs with reference SQL return exactly what the SQL returns."""

import pytest

from popframe.plans import census, reference_sql
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

CENSUS_JOBS = [n for n in reference_sql.names() if hasattr(census, n)]


@pytest.mark.parametrize("name", CENSUS_JOBS)
@pytest.mark.parametrize("tables", ["sf001", "odd_dir", "sf01"])
def test_census_job_matches_sql(spark, request, tables, name):
    if tables == "sf01" and name == "clean_monthly_files":
        pytest.skip("millions of long rows; the wide form is checked on these tables elsewhere")
    table_dir = request.getfixturevalue(tables)
    got = rows_of_spark(getattr(census, name)(spark, table_dir))
    expected = rows_of_duck(duck(table_dir), reference_sql.load(name))
    assert_same(got, expected)

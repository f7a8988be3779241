"""Catalogue-page and download jobs return exactly what their SQL returns."""

import pytest

from popframe.plans import portal, reference_sql
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

PORTAL_JOBS = ["extract_resource_links", "download_manifest", "download_failures",
               "page_link_changes", "pending_downloads"]


@pytest.mark.parametrize("name", PORTAL_JOBS)
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_portal_job_matches_sql(spark, request, tables, name):
    table_dir = request.getfixturevalue(tables)
    got = rows_of_spark(getattr(portal, name)(spark, table_dir))
    expected = rows_of_duck(duck(table_dir), reference_sql.load(name))
    assert len(got) > 0 or len(expected) == 0
    assert_same(got, expected)

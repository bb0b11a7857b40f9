"""Each fully determined query equals its reference SQL, as a multiset of
rows with the same column names, on the smallest scale and on the table copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from adlytics import jobs
from adlytics.plans.reference import reference_sql
from tests.conftest import data_dir, duck
from tests.helpers import diff, rows_of_duck, rows_of_spark

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_query_matches_reference_sql(spark, folder, name, sql):
    root = f"{data_dir()}/{folder}"
    result = getattr(jobs, name)(spark, root)
    con = duck(root)
    expected_columns = [d[0] for d in con.execute(sql).description]
    assert result.columns == expected_columns
    got, want = rows_of_spark(result), rows_of_duck(con, sql)
    assert got == want, diff(got, want)

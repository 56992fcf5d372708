import datetime as dt
import os
import tempfile

import pytest

from cxlens import schemas as S
from cxlens.operators import mart
from cxlens.plans import erasure
from cxlens.sources.catalog import read_table
from tests.compare import compare, rows_equal


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_erasure_equals_sql_and_leaves_nothing_behind(spark, request, folder):
    data = request.getfixturevalue(folder)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = erasure.subscriber_erasure(spark, data, root=root)
    ok, message = compare(report, erasure.SUBSCRIBER_ERASURE_SQL, data)
    assert ok, message
    assert {r.table_name: r.rows_erased for r in report.collect()}["churn_label"] > 0
    for name in erasure.TABLES:
        assert len([d for d in os.listdir(f"{root}/{erasure.LAYER}/{name}") if d.startswith("v")]) == 1
    again = erasure.erase_lines(spark, root, dt.date(2025, 4, 30)).collect()
    assert all(r.rows_erased == 0 and r.rows_before == r.rows_after for r in again)
    # the mart is that of the rows left, computed here row by row
    left = {name: read_table(spark, erasure.LAYER, name, root) for name in S.SOURCES}
    stored = read_table(spark, erasure.LAYER, erasure.MART_TABLE, root)
    ok, message = rows_equal(stored.collect(), mart.rollup_from_wide(mart.subscriber_wide(left)).collect())
    assert ok, message

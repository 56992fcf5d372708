import datetime as dt

import pytest
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.operators import mart_state as M
from cxlens.plans import mart_update as U
from cxlens.sources import read_source
from tests.compare import compare


@pytest.mark.parametrize("since", [S.END_DATE, dt.date(2025, 4, 10), dt.date(2025, 7, 15)])
def test_update_from_any_date_equals_sql_over_all_rows(spark, odd, since):
    ok, message = compare(U.kpi_mart_update(spark, odd, since), U.KPI_MART_UPDATE_SQL, odd)
    assert ok, message


def test_only_changed_lines_are_computed_again(spark, sf001):
    sources = {name: read_source(spark, sf001, name) for name in U.TABLES}
    since, until = S.END_DATE, S.END_DATE + dt.timedelta(days=1)
    changed = M.changed_lines(sources, since, until)
    assert 0 < changed.count() < sources["subscribers"].count() / 5
    before, now = M.known_lines(sources, since), M.known_lines(sources, until)
    assert before.exceptAll(now).select("msisdn").union(now.exceptAll(before).select("msisdn")).join(changed, "msisdn", "left_anti").count() == 0


def test_lines_that_leave_a_group_take_all_of_it(spark):
    # made-up line whose value is lost beside a huge one in floating-point sums
    keys = {k: F.lit("x") for k in S.MART_KEYS}
    values = {m: F.col("v") for m in M.MEASURES} | {"churned": F.lit(None).cast("boolean")}
    small, huge = (spark.createDataFrame([(v,)], "v double").withColumns(keys | values).drop("v") for v in (0.1, 1e20))
    left = M.merged(M.group_sums(small), M.group_sums(huge), M.group_sums(huge, -1))
    assert M.as_mart(left).first().avg_arpu == 0.1
    assert M.merged(left, M.group_sums(small, -1)).count() == 0


def test_no_way_back(spark, sf001):
    U.build_daily_mart(spark, sf001, S.END_DATE)
    with pytest.raises(ValueError, match="after 2025-05-31"):
        U.update_daily_mart(spark, sf001, dt.date(2025, 5, 31))

import datetime as dt

from pyspark.sql import functions as F

from cxlens.functions import first_known, kbit_to_gb, site_id, site_source, tenure_bucket, tenure_days
from cxlens.operators.snapshots import calendar, trailing
from cxlens.sources.catalog import read_table, replace_table


def test_calendar_from_end_date(spark):
    rows = {r["source"]: (r["start_dt"], r["end_dt"]) for r in calendar(spark, dt.date(2025, 6, 30)).collect()}
    assert rows["subscribers"] == (dt.date(2025, 5, 1),) * 2
    assert rows["network_voice"] == rows["network_data"] == (dt.date(2025, 6, 30),) * 2
    assert rows["churn_label"] == (dt.date(2025, 5, 31),) * 2
    assert rows["complaints"] == (dt.date(2025, 5, 31), dt.date(2025, 6, 30))


def test_trailing_window_has_31_dates(spark):
    days = spark.range(0, 40).select(F.date_add(F.lit(dt.date(2025, 5, 25)), F.col("id").cast("int")).alias("dt"))
    kept = [r["dt"] for r in trailing(days, dt.date(2025, 6, 30)).orderBy("dt").collect()]
    assert len(kept) == 31 and kept[0] == dt.date(2025, 5, 31) and kept[-1] == dt.date(2025, 6, 30)


def test_site_fallback_and_tenure_edges(spark):
    rows = [(None, "", "S3", 30), (None, None, "S3", 31), (None, None, None, None), ("S1", "S2", None, -5),
            ("S1", None, None, 181)]
    df = spark.createDataFrame(rows, "h09toh16_site string, h17toh00_site string, h01toh08_site string, d int")
    got = df.select(site_id().alias("s"), site_source().alias("src"), tenure_bucket("d").alias("b")).collect()
    assert [tuple(r) for r in got] == [
        ("", "evening", "Less than 1 Month"), ("S3", "night", "Less than 2 Months"),
        (None, None, "Greater than 6 Months"), ("S1", "day", "Less than 1 Month"),
        ("S1", "day", "Greater than 6 Months")]
    one = spark.createDataFrame([(dt.date(2025, 4, 1), dt.date(2025, 5, 1), 8388608.0 * 3)], "a date, b date, k double")
    r = one.select(tenure_days("a", "b").alias("t"), kbit_to_gb("k").alias("g"),
                   first_known(F.lit(None).cast("string"), F.lit("x")).alias("f")).first()
    assert (r["t"], r["g"], r["f"]) == (30, 3.0, "x")


def test_replace_table_keeps_previous_version_readable(spark):
    a = replace_table(spark, spark.range(3), "t_layer", "t")
    assert a.count() == 3
    # a job may read the table it replaces: the new version is written beside the old one
    b = replace_table(spark, read_table(spark, "t_layer", "t").union(spark.range(10, 12)), "t_layer", "t")
    assert sorted(r[0] for r in b.collect()) == [0, 1, 2, 10, 11]

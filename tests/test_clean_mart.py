import datetime as dt
import math
import os
import unicodedata
from collections import defaultdict

import pytest

from cxlens import schemas as S
from cxlens.plans import clean_mart, kpi
from tests.test_kpi import GROUPS, assert_groups, bucket, joined_rows, measures


def fold(text):
    return None if text is None else "".join(unicodedata.normalize("NFKC", text).split()).lower()


def variant_of(text, values):
    return next((v for v in values if fold(v) == fold(text)), None)


def site(text):
    name = (fold(text) or "").replace("-", "_")
    digits = name.removeprefix("site_")
    return name.upper() if name == f"site_{digits}" and len(digits) == 4 and digits.isascii() and digits.isdigit() else None


def clean_rows(spark, path):
    """One dictionary per subscriber, cleansed one value at a time."""
    def on(name, day):
        return {r.msisdn: r.asDict() for r in spark.read.parquet(f"{path}/{name}.parquet").collect() if r.dt == day}
    people, end = on("subscribers", dt.date(2025, 5, 1)), dt.date(2025, 6, 30)
    voice, data, gone = on("network_voice", end), on("network_data", end), on("churn_label", dt.date(2025, 5, 31))
    technical = set()
    for r in spark.read.parquet(f"{path}/complaints.parquet").collect():
        if r.msisdn and dt.date(2025, 5, 31) <= r.dt <= end and variant_of(r.sr_classification, S.COMPLAINT_CLASSES) == "Technical":
            technical.add(r.msisdn if r.msisdn in people else "".join(r.msisdn.split()).replace("+", ""))
    places = {}
    for r in sorted((r for r in spark.read.parquet(f"{path}/location_history.parquet").collect() if r.valid_from <= end),
                    key=lambda r: r.valid_from):
        places[r.msisdn] = next((s for s in map(site, r[2:5]) if s), None)
    for key, row in people.items():
        yield {**voice.get(key, {}), **data.get(key, {}), **row, "site_id": places.get(key), "technical": key in technical,
               "class": "Technical" if key in technical else None, "churned": key in gone,
               "screen_type": variant_of(row["screen_type"], S.SCREEN_TYPES), "p_segment": variant_of(row["p_segment"], S.SEGMENTS),
               "tenure_bucket": bucket(row["line_subscription_date"], row["dt"])}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_clean_mart_and_its_impact_equal_brute_force(spark, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    clean = list(clean_rows(spark, path))
    got = [r.asDict() | {"class": r.sr_classification} for r in clean_mart.cx_kpi_rollup_clean(spark, path).collect()]
    assert_groups(got, clean, GROUPS)
    assert sum(r["total_subs"] for r in got) == len(clean)

    day = lambda m, d: dt.date(2025, m, d)
    raw = [r | {"class": "Technical" if r["technical"] else None} for r in joined_rows(spark, path, {
        "subscribers": (day(5, 1),) * 2, "network_voice": (day(6, 30),) * 2, "network_data": (day(6, 30),) * 2,
        "complaints": (day(5, 31), day(6, 30)), "churn_label": (day(5, 31),) * 2})]
    raw_all, clean_all = measures(raw), measures(clean)
    key = lambda r: tuple(r[k] for k in GROUPS)
    before = {key(r.asDict() | {"class": r.sr_classification}): r for r in kpi.cx_kpi_rollup_aligned(spark, path).collect()}
    after = {key(r): r for r in got}

    def differs(a, b):
        return (a is None) != (b is None) or (a is not None and not math.isclose(a, b, rel_tol=1e-9))
    changed = defaultdict(int)
    for group in before.keys() | after.keys():
        for name in raw_all:
            changed[name] += group not in before or group not in after or differs(before[group][name], after[group][name])
    impact = {r.kpi: r for r in clean_mart.cx_kpi_dirt_impact(spark, path).collect()}
    assert impact.keys() == raw_all.keys()
    for name, r in impact.items():
        assert not differs(r.raw_value, raw_all[name]) and not differs(r.clean_value, clean_all[name]), name
        assert r.groups_changed == changed[name], name


def test_text_variants(spark):
    # values made up for the test
    texts = ["Smartphone", " smart phone ", "Ｓmartphone", "Feature  Phone", "", None, "phone",
             "SITE_0004", "site-0004", "ＳITE_0004", "SITE_004", "SITE_0004\n", "SITE_00045"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", clean_mart.declared("t", S.SCREEN_TYPES).alias("screen"), clean_mart.clean_site("t").alias("site")).orderBy("i").collect()
    assert [(r.screen, r.site) for r in got] == [(variant_of(t, S.SCREEN_TYPES), site(t)) for t in texts]
    assert [r.screen for r in got[:4]] == ["Smartphone"] * 3 + ["Feature Phone"]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_public_mart_hides_small_groups(spark, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    left, want = list(clean_rows(spark, path)), {}
    dims = ["site_id", "screen_type", "p_segment", "tenure_bucket"]
    for n in range(4, -1, -1):
        groups = defaultdict(list)
        for row in left:
            groups[(n, *[row[d] for d in dims[:n]], *[None] * (4 - n))].append(row)
        want |= {k: rows for k, rows in groups.items() if len(rows) >= 10}
        left = [row for rows in groups.values() if len(rows) < 10 for row in rows]
    got = {(r.grouping_level, *[r[d] for d in dims]): r for r in clean_mart.kpi_mart_public(spark, path).collect()}
    assert got.keys() == want.keys() and len(left) < 10
    for key, rows in want.items():
        arpu = [r["arpu"] for r in rows if r["arpu"] is not None]
        fast = [r["dl_throughput_5g"] for r in rows if r.get("dl_throughput_5g") is not None]
        data = [r["data_traffic"] for r in rows if r.get("data_traffic") is not None]
        r = got[key]
        assert (r.total_subs, r.total_technical_complaints, r.total_churned_users) == (
            len(rows), sum(x["technical"] for x in rows), sum(x["churned"] for x in rows))
        for value, known, result in ((r.avg_arpu, arpu, lambda: sum(arpu) / len(arpu)), (r.avg_dl_throughput_5g, fast, lambda: sum(fast) / len(fast)),
                                     (r.total_data_gb, data, lambda: sum(data) / 8388608)):
            assert value == (pytest.approx(result()) if len(known) >= 10 else None)

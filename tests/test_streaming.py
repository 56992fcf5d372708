"""Streaming jobs over a small made-up ticket feed landed in two parts, checked by brute force."""

import datetime as dt
import os
import random
import tempfile

import pytest

from cxlens import schemas as S
from cxlens.streaming import alerts
from cxlens.streaming import complaints as cs
from cxlens.streaming import jobs
from cxlens.streaming import sites as ss
from tests.compare import compare

H = dt.timedelta(hours=1)
T0 = dt.datetime(2025, 6, 1, 8, 0, 0)


def _tickets():
    # made-up tickets: on time, exactly 48 h late (on time), 49 h late (left out), copies, a null key
    rows = []
    specs = [
        (1, "k1", "Technical", T0, 0.5), (2, "k1", "Technical", T0 + 0.5 * H, 48), (3, "k2", "Billing", T0, 49),
        (4, "k2", "Technical", T0 + 2 * H, 1), (5, None, "Technical", T0 + 2.2 * H, 1),
        (6, "k3", None, T0 + 30 * H, 2), (7, "k1", "technical", T0 + 30 * H, 0.1),
        (8, "k3", "Technical", T0 + 80 * H, 3), (9, "k1", "Technical", T0 + 80.5 * H, 0.2),
    ]
    for tid, key, cls, opened, lag_h in specs:
        r = (key, opened.date(), cls, tid, opened, opened + lag_h * H, None)
        rows.append(r)
        if tid in (1, 4, 8):
            rows.append(r)  # a re-delivered copy
    return rows


def _land(spark, rows, landing, part, t):
    df = spark.createDataFrame(rows, S.COMPLAINTS)
    path = os.path.join(landing, f"part={part}")
    df.coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (t, t))


def _expected(rows):
    seen, on_time = set(), []
    for r in sorted(rows, key=lambda r: r[3]):
        if r[3] in seen:
            continue
        seen.add(r[3])
        if r[5] - r[4] <= 48 * H:
            on_time.append(r)
    daily, hourly = {}, {}
    for key, day, cls, tid, opened, _, _ in on_time:
        if cls == "Technical":
            d = daily.setdefault(day, [set(), set()])
            d[0].add(tid)
            if key is not None:
                d[1].add(key)
        w = opened.replace(minute=0, second=0, microsecond=0)
        h = hourly.setdefault((w, cls), [set(), set()])
        h[0].add(tid)
        if key is not None:
            h[1].add(key)
    return ({k: (len(a), len(b)) for k, (a, b) in daily.items()},
            {k: (len(a), len(b)) for k, (a, b) in hourly.items()}, seen)


@pytest.mark.parametrize("newest_first", [False, True])
def test_ticket_streams_across_a_stop(spark, newest_first):
    rows = sorted(_tickets(), key=lambda r: r[5], reverse=newest_first)  # also a file that arrives days out of order
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    _land(spark, first, landing, 0, 1_700_000_000)

    def run_all():
        cs.ingest_tickets(cs.ticket_feed(spark, landing), f"{root}/tickets", f"{root}/ck1").awaitTermination()
        cs.daily_technical_counts(cs.ticket_feed(spark, landing), f"{root}/daily", f"{root}/ck2").awaitTermination()
        cs.hourly_class_windows(cs.ticket_feed(spark, landing), f"{root}/hourly", f"{root}/ck3").awaitTermination()

    run_all()
    _land(spark, second, landing, 1, 1_700_000_100)
    run_all()
    run_all()
    daily, hourly, ids = _expected(rows)
    got = cs.read_tickets(spark, f"{root}/tickets")
    assert sorted(r["ticket_id"] for r in got.collect()) == sorted(ids)
    got_daily = {r["dt"]: (r["technical_tickets"], r["technical_complainants"])
                 for r in cs.read_daily(spark, f"{root}/daily").collect()}
    assert got_daily == daily
    got_hourly = {(r["window_start"], r["sr_classification"]): (r["tickets"], r["complainants"])
                  for r in cs.read_hourly(spark, f"{root}/hourly").collect()}
    assert got_hourly == hourly
    closed = cs.read_hourly(spark, f"{root}/hourly", now=T0 + 49 * H).collect()
    assert {r["window_start"] for r in closed} == {T0}
    if not newest_first:
        # written once, when the first ticket came that was ingested 48 hours after the window's end
        last = max(r[5] for r in rows)
        written = [(r["window_start"], r["sr_classification"], r["tickets"], r["complainants"]) for r in cs.read_closed(spark, f"{root}/hourly").collect()]
        assert sorted(written, key=repr) == sorted(((*k, *v) for k, v in hourly.items() if k[0] + 49 * H <= last), key=repr)


def _alerts(rows):
    """Alerts by going through each line's tickets."""
    lines, out = {}, []
    for key, _, cls, tid, opened, ingested, _ in {r[3]: r for r in rows}.values():
        if cls == "Technical" and key is not None and ingested - opened <= 48 * H:
            lines.setdefault(key, []).append((opened, tid))
    for key, tickets in lines.items():
        last = None
        for i, (opened, tid) in enumerate(sorted(tickets)):
            recent = sum(o >= opened - 168 * H for o, _ in sorted(tickets)[:i + 1])
            if recent >= 3 and (last is None or opened - last > 168 * H):
                out.append((tid, key, opened, recent))
                last = opened
    return sorted(out)


def test_alerts_are_final_and_written_once(spark):
    pick = random.Random(3)
    rows = []
    for tid in range(300):  # made-up tickets of few lines, some late, some exactly a week apart
        opened = T0 + pick.randrange(60 * 8) * 3 * H
        rows.append((pick.choice(["k1", "k2", "k3", None]), opened.date(), pick.choice(["Technical", "Technical", "Billing"]), tid, opened,
                     opened + pick.choice([0.1, 20, 48, 50]) * H, None))
    rows = sorted(rows + rows[:40], key=lambda r: r[5])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = []
    for part, at in enumerate(range(0, len(rows), 120)):
        _land(spark, rows[at:at + 120], f"{root}/landing", part, 1_700_000_000 + 100 * part)
        alerts.repeat_alerts(cs.ticket_feed(spark, f"{root}/landing"), root, f"{root}/ck").awaitTermination()
        now = sorted(map(tuple, alerts.read_alerts(spark, root).collect()))
        assert set(written) <= set(now)
        written = now
    assert written and set(written) <= set(_alerts(rows))
    assert sorted(map(tuple, alerts.all_alerts(spark, root).collect())) == _alerts(rows)


def test_alerts_over_a_whole_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/complaints.parquet").select(*S.COMPLAINTS.fieldNames()).collect()
    assert sorted(map(tuple, jobs.repeat_fault_alerts(spark, odd).collect())) == _alerts(rows)


def test_site_usage_stream(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = dt.date(2025, 6, 30)
    # made-up network rows: a repeated row, a key without location, a stale date
    data = [("a", day, 8388608.0, 0.0, 0.0, 10.0, None), ("a", day, 8388608.0, 0.0, 0.0, 10.0, None),
            ("b", day, 4194304.0, 0.0, 0.0, None, None), ("c", day, 1.0, 0.0, 0.0, 30.0, None),
            ("a", dt.date(2025, 5, 31), 5.0, 0.0, 0.0, 1.0, None)]
    loc = spark.createDataFrame([("a", "S1", None, None), ("a", None, "S2", None), ("b", "S1", None, None)],
                                S.DEVICE_LOCATION)
    landing = os.path.join(root, "landing")
    spark.createDataFrame(data, S.NETWORK_DATA).write.parquet(landing)
    ss.usage_sums(ss.network_feed(spark, landing), f"{root}/p", f"{root}/ck").awaitTermination()
    got = {r["site_id"]: (r["rows"], r["subscribers"], r["total_data_gb"], r["avg_dl_throughput_4g"])
           for r in ss.site_usage(spark, f"{root}/p", loc).collect()}
    assert got == {"S1": (3, 2, 2.5, 10.0), "S2": (2, 1, 2.0, 10.0), None: (1, 1, 1 / 8388608, 30.0)}


JOBS = [(jobs.complaint_stream_ingest, jobs.COMPLAINT_STREAM_INGEST_SQL),
        (jobs.complaint_stream_daily, jobs.COMPLAINT_STREAM_DAILY_SQL),
        (jobs.complaint_hourly_stream, jobs.COMPLAINT_HOURLY_STREAM_SQL),
        (jobs.site_kpi_stream, jobs.SITE_KPI_STREAM_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_stream_over_a_whole_table(spark, odd, job, sql):
    ok, msg = compare(job(spark, odd), sql, odd)
    assert ok, msg


def test_feed_without_technical_tickets_gives_no_daily_rows(spark, tmp_path):
    # a made-up ticket about billing
    row = ("k1", T0.date(), "Billing", 1, T0, T0 + H, None)
    spark.createDataFrame([row], S.COMPLAINTS).write.parquet(str(tmp_path / "complaints.parquet"))
    got = jobs.complaint_stream_daily(spark, str(tmp_path))
    assert got.columns == ["dt", "technical_tickets", "technical_complainants"] and got.count() == 0

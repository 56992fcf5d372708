"""The customer-experience KPI mart.

Subscribers are left-joined on ``msisdn`` to data KPIs, locations, voice
KPIs, technical complainants and churn labels, then grouped by site, device
type, segment, complaint class and tenure bucket.

Plan notes:

* All five joins use the same key, so every per-key table is
  hash-partitioned on ``msisdn`` and the joins run without re-shuffling
  their left side (subscriber groups and sites are combined by their own
  keys first, then shuffled by ``msisdn`` as small aggregated tables).
  No side is broadcast by hint: every input grows with the subscriber base
  (adaptive execution may still pick a broadcast at run time from measured
  sizes).
* The complaint log is reduced to one row per technical complainant before
  the join, so repeated tickets cannot multiply the other measures, and the
  hot complaint key collapses in the map-side partial aggregation.
* The mart is a factorized aggregate join: every source is first reduced
  to one row per key (and per subscriber group or site) with its row count
  and measure sums, the small per-key tables are joined, and each measure's
  sum and count are scaled by the row counts of the other sides - which
  equals summing every joined row, without building the product of
  repeated rows.  A key with millions of copies thus costs one row after
  the map-side combine, and no join task ever holds a hot key's rows.
* The three distinct counts need no distinct aggregate: the joined per-key
  rows are unique per (mart keys, msisdn), so distinct subscribers,
  complainants and churners are plain counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.functions import kbit_to_gb, site_id, tenure_bucket, tenure_days
from cxlens.schemas import MART_COLUMNS, MART_KEYS, TECHNICAL


def of_class(tickets: DataFrame, value: str = TECHNICAL) -> DataFrame:
    """Tickets of one class by exact, case-sensitive equality (a null class is dropped)."""
    return tickets.where(F.col("sr_classification") == F.lit(value))


def class_complainants(tickets: DataFrame, value: str = TECHNICAL) -> DataFrame:
    """Distinct (msisdn, sr_classification) pairs of one class: one row per key.

    The class is constant after the filter, so the pair distinct is a
    distinct on the key; a null key forms one row (it never matches a join).
    """
    return (of_class(tickets, value).select("msisdn").distinct()
            .withColumn("sr_classification", F.lit(value)))


def subscriber_wide(sources: dict[str, DataFrame], value: str = TECHNICAL) -> DataFrame:
    """One joined row per subscriber row and match in each source, before grouping.

    ``sources`` holds (staged or raw) subscribers, device_location,
    network_voice, network_data, complaints and churn_label.  The other
    sources' ``dt`` columns are dropped; tenure uses the subscriber's own.
    """
    sub = sources["subscribers"].select(
        "msisdn", "dt", "line_type", "line_subscription_date", "screen_type", "p_segment",
        "arpu", "voice_traffic", "volte_success_ratio", "volte_drop_ratio")
    data = sources["network_data"].select(
        "msisdn", "data_traffic", "dl_traffic_4g", "dl_traffic_5g",
        "dl_throughput_4g", "dl_throughput_5g")
    loc = sources["device_location"].select("msisdn", "h09toh16_site", "h17toh00_site", "h01toh08_site")
    voice = sources["network_voice"].select("msisdn", "call_success_ratio_2g", "call_drop_ratio_2g")
    tech = class_complainants(sources["complaints"], value).select(
        F.col("msisdn").alias("complaint_msisdn"),
        F.col("sr_classification").alias("complaint_class"))
    churn = sources["churn_label"].select(
        F.col("msisdn").alias("churn_msisdn"), F.col("dt").alias("churn_dt"))
    wide = (sub.join(data, "msisdn", "left")
            .join(loc, "msisdn", "left")
            .join(voice, "msisdn", "left")
            .join(tech, F.col("msisdn") == F.col("complaint_msisdn"), "left")
            .join(churn, F.col("msisdn") == F.col("churn_msisdn"), "left"))
    return wide.select(
        "msisdn", "dt", "line_type", "line_subscription_date", "screen_type", "p_segment",
        "arpu", "voice_traffic", "volte_success_ratio", "volte_drop_ratio",
        "h09toh16_site", "h17toh00_site", "h01toh08_site",
        "call_success_ratio_2g", "call_drop_ratio_2g",
        "data_traffic", "dl_traffic_4g", "dl_traffic_5g", "dl_throughput_4g", "dl_throughput_5g",
        "complaint_msisdn", "complaint_class", "churn_msisdn", "churn_dt")


def with_mart_keys(wide: DataFrame) -> DataFrame:
    """Add the five grouping keys of the mart to joined rows."""
    return wide.select(
        site_id().alias("site_id"),
        "screen_type",
        "p_segment",
        F.col("complaint_class").alias("sr_classification"),
        tenure_bucket(tenure_days("line_subscription_date", "dt")).alias("tenure_bucket"),
        *[c for c in wide.columns if c not in ("screen_type", "p_segment")],
    )


# Mean measures: output name -> source column.
MEAN_MEASURES = {
    "avg_arpu": "arpu",
    "avg_call_success_2g": "call_success_ratio_2g",
    "avg_volte_success": "volte_success_ratio",
    "avg_call_drop_2g": "call_drop_ratio_2g",
    "avg_volte_drop": "volte_drop_ratio",
    "avg_dl_throughput_4g": "dl_throughput_4g",
    "avg_dl_throughput_5g": "dl_throughput_5g",
}
# Sum measures: output name -> (source column, converts Kbit to GB).
SUM_MEASURES = {
    "total_voice_traffic": ("voice_traffic", False),
    "total_data_gb": ("data_traffic", True),
    "total_dl_4g_gb": ("dl_traffic_4g", True),
    "total_dl_5g_gb": ("dl_traffic_5g", True),
}


def _mean(s: Column, n: Column) -> Column:
    return F.when(n > 0, s / n)


def aggregate_keyed(keyed: DataFrame, keys: list[str]) -> DataFrame:
    """Group keyed joined rows by ``keys`` with the mart's measures.

    Two levels: per (keys, msisdn) partial sums and counts and complaint /
    churn flags, then per keys.  Averages are sum / count of the joined rows,
    never averages of averages.
    """
    lvl1_aggs = [F.max(F.col("complaint_msisdn").isNotNull().cast("int")).alias("_cmp"),
                 F.max(F.col("churn_msisdn").isNotNull().cast("int")).alias("_chn")]
    for name, src in MEAN_MEASURES.items():
        lvl1_aggs += [F.sum(src).alias(f"_s_{name}"), F.count(src).alias(f"_n_{name}")]
    for name, (src, _) in SUM_MEASURES.items():
        lvl1_aggs.append(F.sum(src).alias(f"_s_{name}"))
    per_key = keyed.groupBy(*keys, "msisdn").agg(*lvl1_aggs)

    lvl2 = [F.count("msisdn").alias("total_subs"),
            F.count(F.when(F.col("_cmp") == 1, F.col("msisdn"))).alias("total_technical_complaints"),
            F.count(F.when(F.col("_chn") == 1, F.col("msisdn"))).alias("total_churned_users")]
    for name in MEAN_MEASURES:
        lvl2 += [F.sum(f"_s_{name}").alias(f"_s_{name}"), F.sum(f"_n_{name}").alias(f"_n_{name}")]
    for name in SUM_MEASURES:
        lvl2.append(F.sum(f"_s_{name}").alias(f"_s_{name}"))
    grouped = per_key.groupBy(*keys).agg(*lvl2)

    out = {
        "total_subs": F.col("total_subs"),
        "total_technical_complaints": F.col("total_technical_complaints"),
        "total_churned_users": F.col("total_churned_users"),
    }
    for name in MEAN_MEASURES:
        out[name] = _mean(F.col(f"_s_{name}"), F.col(f"_n_{name}"))
    for name, (_, to_gb) in SUM_MEASURES.items():
        out[name] = kbit_to_gb(f"_s_{name}") if to_gb else F.col(f"_s_{name}")
    return grouped.select(*keys, *[e.alias(n) for n, e in out.items()])


SUB_MEASURES = ["arpu", "voice_traffic", "volte_success_ratio", "volte_drop_ratio"]
DATA_MEASURES = ["data_traffic", "dl_traffic_4g", "dl_traffic_5g", "dl_throughput_4g", "dl_throughput_5g"]
VOICE_MEASURES = ["call_success_ratio_2g", "call_drop_ratio_2g"]


def _sums(df: DataFrame, keys: list, measures: list[str], rows: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(rows)]
    for c in measures:
        aggs += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_c_{c}")]
    return df.groupBy(*keys).agg(*aggs)


def _sites_and_complainants(sources: dict[str, DataFrame], value: str) -> tuple[DataFrame, DataFrame]:
    """(_k_loc, site_id, _n_loc) and (_k_cmp, sr_classification): what the other sources add to the mart's keys."""
    known = F.col("msisdn").isNotNull()
    loc = (sources["device_location"].where(known).groupBy(F.col("msisdn").alias("_k_loc"), site_id().alias("site_id"))
           .agg(F.count(F.lit(1)).alias("_n_loc")))
    tech = class_complainants(sources["complaints"], value).where(known).select(
        F.col("msisdn").alias("_k_cmp"), F.col("sr_classification"))
    return loc, tech


def subscriber_counts(sources: dict[str, DataFrame], value: str = TECHNICAL) -> DataFrame:
    """The mart's keys and ``total_subs`` alone, from the three sources that decide them."""
    subs = sources["subscribers"].select(
        "msisdn", "screen_type", "p_segment", tenure_bucket(tenure_days("line_subscription_date", "dt")).alias("tenure_bucket")).distinct()
    loc, tech = _sites_and_complainants(sources, value)
    placed = subs.join(loc, F.col("msisdn") == F.col("_k_loc"), "left").join(tech, F.col("msisdn") == F.col("_k_cmp"), "left")
    return placed.groupBy(*MART_KEYS).agg(F.count("msisdn").alias("total_subs"))


def keyed_groups(sources: dict[str, DataFrame], value: str = TECHNICAL) -> DataFrame:
    """One row per (msisdn, subscriber group, site): the factorized joined rows of the mart.

    Columns: the five mart keys, ``msisdn``, flags ``_cmp`` and ``_chn``,
    and per measure ``_s_<m>`` / ``_c_<m>``: its sum and non-null count over
    all joined rows the combination stands for.
    """
    sub = sources["subscribers"].select(
        "msisdn", "screen_type", "p_segment",
        tenure_bucket(tenure_days("line_subscription_date", "dt")).alias("tenure_bucket"), *SUB_MEASURES)
    groups = _sums(sub, ["msisdn", "screen_type", "p_segment", "tenure_bucket"], SUB_MEASURES, "_n_sub")
    key = F.col("msisdn")

    def right(name: str, cols: list[str]) -> DataFrame:
        return sources[name].where(key.isNotNull()).select("msisdn", *cols)

    data = _sums(right("network_data", DATA_MEASURES), ["msisdn"], DATA_MEASURES, "_n_data") \
        .withColumnRenamed("msisdn", "_k_data")
    voice = _sums(right("network_voice", VOICE_MEASURES), ["msisdn"], VOICE_MEASURES, "_n_voice") \
        .withColumnRenamed("msisdn", "_k_voice")
    loc, tech = _sites_and_complainants(sources, value)
    churn = right("churn_label", []).groupBy(F.col("msisdn").alias("_k_chn")).agg(
        F.count(F.lit(1)).alias("_n_chn"))
    j = (groups.join(data, key == F.col("_k_data"), "left")
         .join(loc, key == F.col("_k_loc"), "left")
         .join(voice, key == F.col("_k_voice"), "left")
         .join(tech, key == F.col("_k_cmp"), "left")
         .join(churn, key == F.col("_k_chn"), "left"))
    # an unmatched left join still yields one joined row
    n = {side: F.coalesce(F.col(f"_n_{side}"), F.lit(1)) for side in ("sub", "data", "loc", "voice", "chn")}

    def scaled(measure: str, own: str) -> list[Column]:
        others = F.lit(1)
        for side, c in n.items():
            if side != own:
                others = others * c
        return [(F.col(f"_s_{measure}") * others).alias(f"_s_{measure}"),
                (F.coalesce(F.col(f"_c_{measure}"), F.lit(0)) * others).alias(f"_c_{measure}")]

    cols = []
    for m in SUB_MEASURES:
        cols += scaled(m, "sub")
    for m in DATA_MEASURES:
        cols += scaled(m, "data")
    for m in VOICE_MEASURES:
        cols += scaled(m, "voice")
    return j.select(
        "site_id", "screen_type", "p_segment", "sr_classification", "tenure_bucket", "msisdn",
        F.col("_k_cmp").isNotNull().cast("int").alias("_cmp"), F.col("_k_chn").isNotNull().cast("int").alias("_chn"),
        *cols)


def _rollup(keyed: DataFrame, keys: list[str]) -> DataFrame:
    """The mart measures per ``keys`` from factorized per-key rows (unique per keys and msisdn)."""
    aggs = [F.count("msisdn").alias("total_subs"),
            F.count(F.when(F.col("_cmp") == 1, F.col("msisdn"))).alias("total_technical_complaints"),
            F.count(F.when(F.col("_chn") == 1, F.col("msisdn"))).alias("total_churned_users")]
    for m in SUB_MEASURES + DATA_MEASURES + VOICE_MEASURES:
        aggs += [F.sum(f"_s_{m}").alias(f"_s_{m}"), F.sum(f"_c_{m}").alias(f"_c_{m}")]
    g = keyed.groupBy(*keys).agg(*aggs)
    out = {"total_subs": F.col("total_subs"),
           "total_technical_complaints": F.col("total_technical_complaints"),
           "total_churned_users": F.col("total_churned_users")}
    for name, src in MEAN_MEASURES.items():
        out[name] = _mean(F.col(f"_s_{src}"), F.col(f"_c_{src}"))
    for name, (src, to_gb) in SUM_MEASURES.items():
        out[name] = kbit_to_gb(f"_s_{src}") if to_gb else F.col(f"_s_{src}")
    return g.select(*keys, *[e.alias(k) for k, e in out.items()])


def kpi_rollup(sources: dict[str, DataFrame], value: str = TECHNICAL,
               assume_unique_keys: bool = False) -> DataFrame:
    """The 19-column KPI mart from the six sources, one lazy plan.

    By default the factorized plan, exact for any data.  With
    ``assume_unique_keys`` (sources whose key tests passed: at most one row
    per key in every source but the complaint log) the joined rows are
    grouped directly, which skips the per-source aggregations and is faster
    when keys are unique; it gives the same mart on such sources.
    """
    if assume_unique_keys:
        return rollup_from_wide(subscriber_wide(sources, value))
    return rollup_from_groups(keyed_groups(sources, value))


def rollup_from_groups(keyed: DataFrame) -> DataFrame:
    """The KPI mart from the rows of :func:`keyed_groups`."""
    return _rollup(keyed, MART_KEYS).select(*MART_COLUMNS)


def totals_from_groups(keyed: DataFrame) -> DataFrame:
    """The mart's measures over all rows of :func:`keyed_groups` as one group, in one row."""
    sums = [c for c in keyed.columns if c.startswith(("_s_", "_c_"))]
    per_key = keyed.groupBy("msisdn").agg(F.max("_cmp").alias("_cmp"), F.max("_chn").alias("_chn"), *[F.sum(c).alias(c) for c in sums])
    return _rollup(per_key, [])


def rollup_from_wide(wide: DataFrame) -> DataFrame:
    """The KPI mart computed from joined profile rows (:func:`subscriber_wide`), row by row."""
    return aggregate_keyed(with_mart_keys(wide), MART_KEYS).select(*MART_COLUMNS)


def preview(mart: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` mart rows ordered by the five keys, ascending, nulls last."""
    return mart.orderBy(*[F.col(k).asc_nulls_last() for k in MART_KEYS]).limit(n)


SUBTOTAL_DIMS = ["site_id", "screen_type", "p_segment", "tenure_bucket"]


def kpi_rollup_subtotals(sources: dict[str, DataFrame], value: str = TECHNICAL) -> DataFrame:
    """Mart measures at every leading prefix of (site, device, segment, tenure) and a grand total.

    ``grouping_level`` is the number of dimensions used; unused dimensions
    are null.  Each level is computed from the joined rows, never from a
    finer level's averages: the joined rows are first reduced to one row per
    (all dimensions, msisdn), stored with a reliable checkpoint and partitioned
    once by msisdn.  Each level adds up the (dimensions, msisdn) rows of the
    next finer one in place, and shuffles only its small result.  The joins run
    once, and no row is expanded per level as a ROLLUP with distinct counts would do.
    """
    from cxlens.session import shared_dir

    shared_dir(sources["subscribers"].sparkSession)
    keyed = keyed_groups(sources, value)
    per_key = keyed.groupBy(*SUBTOTAL_DIMS, "msisdn").agg(
        F.max("_chn").alias("_chn"),
        F.sum("_s_arpu").alias("_s_arpu"), F.sum("_c_arpu").alias("_n_arpu"),
        F.sum("_s_data_traffic").alias("_s_data")).checkpoint(eager=True).repartition("msisdn")
    levels = []
    for n in range(len(SUBTOTAL_DIMS), -1, -1):
        dims = SUBTOTAL_DIMS[:n]
        if n < len(SUBTOTAL_DIMS):
            per_key = per_key.groupBy(*dims, "msisdn").agg(
                F.max("_chn").alias("_chn"), F.sum("_s_arpu").alias("_s_arpu"),
                F.sum("_n_arpu").alias("_n_arpu"), F.sum("_s_data").alias("_s_data"))
        lvl = (per_key.groupBy(*dims).agg(
                   F.count("msisdn").alias("total_subs"),
                   F.count(F.when(F.col("_chn") == 1, F.col("msisdn"))).alias("total_churned_users"),
                   F.sum("_s_arpu").alias("_s_arpu"), F.sum("_n_arpu").alias("_n_arpu"),
                   F.sum("_s_data").alias("_s_data")))
        levels.append(lvl.select(
            F.lit(n).cast("int").alias("grouping_level"),
            *[F.col(d) if d in dims else F.lit(None).cast("string").alias(d) for d in SUBTOTAL_DIMS],
            "total_subs", "total_churned_users",
            _mean(F.col("_s_arpu"), F.col("_n_arpu")).alias("avg_arpu"),
            kbit_to_gb("_s_data").alias("total_data_gb")))
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out

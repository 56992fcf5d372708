"""Cleansing reports: how dirty category values and mistyped keys map back to clean ones.

These are the inputs to cleansing rules in staging: which stored variants a
rule would fold into a declared value, and which orphan ticket keys are
formatting slips of a real subscriber key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens import schemas as S
from cxlens.functions.columns import _FULL_WIDTH, _HALF_WIDTH, canonical_text, repaired_key
from cxlens.operators.quality import keys_of
from cxlens.sources import read_source


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored category value outside its declared list, with the declared value it normalises to.

    ``canonical`` is the declared value equal to the stored one after
    :func:`cxlens.functions.columns.canonical_text` and case folding, or
    null when the value is not a variant of any declared value (empty
    text, unknown words).  ``rows`` counts rows holding the stored value.
    """
    parts = []
    for table, column, values in S.ACCEPTED_VALUES:
        df = read_source(spark, data_dir, table)
        c = F.col(column)
        bad = df.where(c.isNotNull() & ~c.isin(values)).groupBy(c.alias("value")).agg(
            F.count(F.lit(1)).alias("rows"))
        folded = F.lower(canonical_text("value"))
        canonical = None
        for v in values:
            cond = folded == F.lit(v.lower())
            canonical = F.when(cond, F.lit(v)) if canonical is None else canonical.when(cond, F.lit(v))
        parts.append(bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                "value", canonical.alias("canonical"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def complaint_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan ticket keys that match a subscriber key once blanks and '+' are removed.

    Tickets are reduced to one row per stored key before either join, so a
    hot key costs one row.  ``tickets`` counts distinct tickets of the key.
    """
    t = read_source(spark, data_dir, "complaints").where(F.col("msisdn").isNotNull())
    per_key = t.groupBy("msisdn", "ticket_id").agg(F.count(F.lit(1)).alias("_c")).groupBy("msisdn").agg(
        F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("tickets"))
    parents = keys_of(read_source(spark, data_dir, "subscribers"))
    orphans = per_key.join(parents, F.col("msisdn") == F.col("_parent_key"), "left_anti")
    repaired = orphans.withColumn("repaired_msisdn", repaired_key("msisdn"))
    return repaired.join(parents, F.col("repaired_msisdn") == F.col("_parent_key"), "inner").select(
        "msisdn", "repaired_msisdn", "rows", "tickets")


# Canonical site ids: SITE_ followed by four digits.
CANONICAL_SITE = r"^SITE_[0-9]{4}$"


def canonical_site(c) -> F.Column:
    """The canonical site id of a site text, or null when it is no variant of one.

    Blanks, Unicode spaces and full-width letters are normalised, case is
    folded, a hyphen or blank may stand for the underscore, and the number
    is zero-padded to four digits.
    """
    t = F.upper(canonical_text(c))
    digits = F.regexp_extract(t, r"^SITE[-_ ]?([0-9]{1,4})$", 1)
    return F.when(digits != "", F.concat(F.lit("SITE_"), F.lpad(digits, 4, "0")))


def site_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-canonical site text of each site column, with its canonical id and rows.

    Variants split KPI groups by site, so these are the candidates for a
    site-cleansing rule.
    """
    loc = read_source(spark, data_dir, "device_location")
    cells = loc.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in S.SITE_COLUMNS])).alias("x"))
    bad = cells.select("x.*").where(F.col("value").isNotNull() & ~F.col("value").rlike(CANONICAL_SITE))
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).select(
        "column_name", "value", canonical_site("value").alias("canonical"), "rows")


def _duck_canonical(c: str) -> str:
    ws = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    half = _HALF_WIDTH.replace("'", "''")
    return f"trim(regexp_replace(translate({c}, '{_FULL_WIDTH}', '{half}'), '{ws}', ' ', 'g'))"


def _variants_sql() -> str:
    parts = []
    for table, column, values in S.ACCEPTED_VALUES:
        lst = ", ".join(f"'{v}'" for v in values)
        case = " ".join(f"when lower({_duck_canonical('value')}) = '{v.lower()}' then '{v}'" for v in values)
        parts.append(f"select '{table}' as table_name, '{column}' as column_name, value, "
                     f"case {case} end as canonical, rows from "
                     f"(select {column} as value, count(*) as rows from {table} "
                     f"where {column} is not null and {column} not in ({lst}) group by {column}) v")
    return "\nunion all\n".join(parts)


CATEGORY_VARIANTS_SQL = _variants_sql()

COMPLAINT_KEY_REPAIR_SQL = r"""
with k as (
    select msisdn, count(*) as rows, count(distinct ticket_id) as tickets
    from complaints where msisdn is not null group by msisdn
), o as (
    select * from k where not exists (select 1 from subscribers s where s.msisdn = k.msisdn)
), r as (
    select msisdn, regexp_replace(msisdn,
        '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}+]', '', 'g')
        as repaired_msisdn, rows, tickets from o
)
select msisdn, repaired_msisdn, rows, tickets from r
where exists (select 1 from subscribers s where s.msisdn = r.repaired_msisdn)
"""

SITE_ID_VARIANTS_SQL = "\nunion all\n".join(f"""
select '{c}' as column_name, value,
       case when regexp_extract(upper({_duck_canonical('value')}), '^SITE[-_ ]?([0-9]{{1,4}})$', 1) <> ''
            then 'SITE_' || lpad(regexp_extract(upper({_duck_canonical('value')}), '^SITE[-_ ]?([0-9]{{1,4}})$', 1),
                                 4, '0') end as canonical,
       rows
from (select {c} as value, count(*) as rows from device_location
      where {c} is not null and not regexp_full_match({c}, 'SITE_[0-9]{{4}}') group by {c}) v""" for c in S.SITE_COLUMNS)

import os

import pytest

from cxlens.functions.columns import canonical_text, repaired_key
from cxlens.plans import cleansing
from tests.compare import compare

CASES = [
    ("category_variants", cleansing.category_variants, cleansing.CATEGORY_VARIANTS_SQL),
    ("complaint_key_repair", cleansing.complaint_key_repair, cleansing.COMPLAINT_KEY_REPAIR_SQL),
    ("site_id_variants", cleansing.site_id_variants, cleansing.SITE_ID_VARIANTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_equivalent_sql(spark, name, job, sql, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(job(spark, path), sql, path)
    assert ok, msg


def test_normalisation_of_odd_text(spark):
    # made-up variants for the test: blanks, a non-breaking space, full-width letters, a plus sign
    rows = [(" Smart phone ", "+9665 1234\t5678"), ("ＳＯＨＯ", " 96651234567 8"), ("", None)]
    df = spark.createDataFrame(rows, "v string, k string")
    got = df.select(canonical_text("v").alias("c"), repaired_key("k").alias("r")).collect()
    assert [(r["c"], r["r"]) for r in got] == [("Smart phone", "966512345678"), ("SOHO", "966512345678"),
                                               ("", None)]


def test_canonical_site(spark):
    # made-up site texts for the test
    rows = [("site_0003",), (" SITE_0001",), ("SITE-0004",), ("",), ("SITE 7",), ("DOWNTOWN",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(cleansing.canonical_site("v")).collect()]
    assert got == ["SITE_0003", "SITE_0001", "SITE_0004", None, "SITE_0007", None]

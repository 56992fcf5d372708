"""Property tests of column functions against plain Python statements of their rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cxlens.functions import tenure_bucket
from cxlens.plans.cleansing import canonical_site


def bucket_of(days):
    if days is None:
        return "Greater than 6 Months"
    for bound, label in ((30, "Less than 1 Month"), (60, "Less than 2 Months"), (90, "Less than 3 Months"),
                         (180, "Less than 6 Months")):
        if days <= bound:
            return label
    return "Greater than 6 Months"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-400, max_value=2000)), min_size=1, max_size=60))
def test_tenure_bucket_matches_rule(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r[0] for r in df.select(tenure_bucket("d")).collect()]
    assert got == [bucket_of(d) for d in days]


def site_of(text):
    t = re.sub(r"\s+", " ", text).strip().upper()
    m = re.fullmatch(r"SITE[-_ ]?([0-9]{1,4})", t)
    return f"SITE_{int(m.group(1)):04d}" if m else None


sites = st.builds(lambda pre, sep, num, post, upper: (pre + ("SITE" if upper else "site") + sep + num + post),
                  st.sampled_from(["", " ", "  "]), st.sampled_from(["_", "-", " ", "", "__"]),
                  st.text(alphabet="0123456789", min_size=0, max_size=5), st.sampled_from(["", " ", "x"]),
                  st.booleans())


@settings(max_examples=20, deadline=None)
@given(st.lists(sites, min_size=1, max_size=40))
def test_canonical_site_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(canonical_site("v")).collect()]
    assert got == [site_of(t) for t in texts]

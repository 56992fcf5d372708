"""Column expressions: site fallback, tenure, unit conversion, hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cxlens.schemas import KBIT_PER_GB, SITE_COLUMNS

# Tenure buckets: inclusive upper bound in days and label, first match wins.
TENURE_BOUNDS = [
    (30, "Less than 1 Month"),
    (60, "Less than 2 Months"),
    (90, "Less than 3 Months"),
    (180, "Less than 6 Months"),
]
TENURE_DEFAULT = "Greater than 6 Months"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_known(*cols: str | Column) -> Column:
    """First non-null of the given columns (empty text is a value)."""
    return F.coalesce(*[_col(c) for c in cols])


def site_id(prefix: str = "") -> Column:
    """Serving site: the day site, else the evening site, else the night site."""
    return first_known(*[f"{prefix}{c}" for c in SITE_COLUMNS])


def site_source(prefix: str = "") -> Column:
    """Which period supplied :func:`site_id`: 'day', 'evening', 'night' or null."""
    day, evening, night = (F.col(f"{prefix}{c}") for c in SITE_COLUMNS)
    return (F.when(day.isNotNull(), F.lit("day"))
            .when(evening.isNotNull(), F.lit("evening"))
            .when(night.isNotNull(), F.lit("night")))


def tenure_days(start: str | Column = "line_subscription_date", as_of: str | Column = "dt") -> Column:
    """Days from the subscription date to the snapshot date (negative if the start is later)."""
    return F.datediff(_col(as_of), _col(start))


def tenure_bucket(days: str | Column, bounds=TENURE_BOUNDS, default: str = TENURE_DEFAULT) -> Column:
    """Bucket label of a day count; bounds are inclusive and null lands in the default."""
    d = _col(days)
    expr = None
    for bound, label in bounds:
        expr = (F.when(d <= bound, F.lit(label)) if expr is None
                else expr.when(d <= bound, F.lit(label)))
    return expr.otherwise(F.lit(default))


def kbit_to_gb(c: str | Column) -> Column:
    """Kbit to GB (divide by 8 x 1024^2) as a double."""
    return _col(c) / F.lit(KBIT_PER_GB)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def hash_uniform(seed: int, *cols: str | Column) -> Column:
    """A uniform value in [0, 1) that depends only on the seed and the columns.

    Used for reproducible sampling and hold-out splits that do not depend on
    partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


# Full-width ASCII forms U+FF01..U+FF5E map to U+0021..U+007E (a fixed offset), and the
# ideographic space U+3000 to a space.
_FULL_WIDTH = "".join(chr(0xFF01 + i) for i in range(94)) + "　"
_HALF_WIDTH = "".join(chr(0x21 + i) for i in range(94)) + " "


def canonical_text(c: str | Column) -> Column:
    """Text with full-width letters made ASCII, Unicode white-space runs made one space, and trimmed."""
    t = F.translate(_col(c), _FULL_WIDTH, _HALF_WIDTH)
    return F.trim(F.regexp_replace(t, r"(?U)\s+", " "))


def repaired_key(c: str | Column) -> Column:
    """A subscriber key with every white-space character and '+' removed."""
    return F.regexp_replace(_col(c), r"(?U)[\s+]", "")

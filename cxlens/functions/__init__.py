"""Column expressions shared by the jobs."""

from cxlens.functions.columns import (
    first_known,
    hash_uniform,
    kbit_to_gb,
    safe_ratio,
    site_id,
    site_source,
    tenure_bucket,
    tenure_days,
)

__all__ = [
    "first_known", "hash_uniform", "kbit_to_gb", "safe_ratio", "site_id",
    "site_source", "tenure_bucket", "tenure_days",
]

"""Deterministic sampling and fold assignment for training data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**40


def in_sample(fraction: Column | float, *keys: Column | str) -> Column:
    """Return a predicate that samples ``fraction`` of the rows by key hash, so task retries select the same rows."""
    return (
        F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS))
        < F.lit(fraction) * _HASH_BUCKETS
    )


def in_fold(key: str, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo ``n_folds``, is ``fold``. Null keys are in no fold."""
    return F.coalesce(
        F.crc32(F.col(key).cast("string")) % n_folds == fold, F.lit(False)
    )

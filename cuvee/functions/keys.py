"""Record keys and the seeded hold-out split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bucket(text: Column, seed: int = 1, buckets: int = 100) -> Column:
    """Bucket in ``[0, buckets)`` from the first 8 hex digits of ``md5('<seed>:' || text)``.

    The bucket depends only on the text, so a split built on it is the same for any row order,
    partitioning or rerun.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def is_holdout(text: Column, seed: int = 1, percent: int = 20) -> Column:
    """True for the hold-out share of keys (about ``percent``%)."""
    return hash_bucket(text, seed) < F.lit(percent)


def sample_holdout(sample_id: Column | str = "sample_id", seed: int = 1, percent: int = 20) -> Column:
    return is_holdout(_col(sample_id).cast("string"), seed, percent)


def split_part(holdout: Column) -> Column:
    """``'test'`` for hold-out rows, else ``'train'``."""
    return F.when(holdout, F.lit("test")).otherwise(F.lit("train"))


def random_event_key() -> Column:
    """A new random key of 32 lowercase hex digits (built-in, marked nondeterministic)."""
    return F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))


def stable_event_key(c: Column | str) -> Column:
    """A key derived from a value: md5 of its text, 32 lowercase hex digits.

    Replays of the same row get the same key, so consumers can drop redelivered records.
    """
    return F.md5(_col(c).cast("string"))


def key_bytes(c: Column | str) -> Column:
    """Key text as ASCII bytes for a topic record."""
    return F.encode(_col(c), "UTF-8")

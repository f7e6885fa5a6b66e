"""Rounding and hashing expressions with fixed, documented semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmod.functions.text import as_col


def round_half_up(x: Column | str, places: int = 3) -> Column:
    """floor(x * 10^places + 0.5) / 10^places, the same on every engine."""
    scale = float(10 ** places)
    return F.floor(as_col(x) * scale + 0.5) / scale


def md5_bucket(key: Column | str, seed: int | str, buckets: int = 100) -> Column:
    """Bucket of a key: first 8 hex digits of MD5('<seed>:' + key) as an unsigned number, modulo ``buckets``.

    Depends only on the key, so a split is the same whatever the partitioning
    and repeated rows of a key land on the same side.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def split_side(key: Column | str, seed: int = 42, train_percent: int = 80) -> Column:
    """'train' when the key's MD5 bucket is below ``train_percent``, else 'test'."""
    return F.when(md5_bucket(key, seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def shuffle_key(key: Column | str, seed: int = 42) -> Column:
    """Sort key of a reproducible permutation: lower-case hex MD5 of 'shuffle:<seed>:' + key."""
    return F.md5(F.concat(F.lit(f"shuffle:{seed}:"), as_col(key).cast("string")))

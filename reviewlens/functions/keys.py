"""Keyed, partition-independent pseudo-random assignment.

A row's split and fold come from an MD5 digest of a salt, the seed and its key, so
they do not depend on partitioning, ordering or the process (unlike ``randomSplit``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def keyed_hash(salt: str, key: Column, seed: int = SEED) -> Column:
    """First 8 hex digits of md5('<salt>:<seed>:<key>') as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_of(key: Column, test_percent: int = 20, seed: int = SEED) -> Column:
    """'test' for about ``test_percent`` % of keys, else 'train'."""
    return F.when(keyed_hash("split", key, seed) % 100 >= 100 - test_percent, F.lit("test")).otherwise(
        F.lit("train")
    )


def fold_of(key: Column, num_folds: int = 3, seed: int = SEED) -> Column:
    """Cross-validation fold 0 .. num_folds - 1 of a key."""
    return (keyed_hash("fold", key, seed) % num_folds).cast("int")

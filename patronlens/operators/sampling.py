"""Deterministic hash-based sampling that depends only on the keys and seed, not on row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod

from patronlens.functions.expressions import quote_identifier
from patronlens.operators.joins import null_safe_join
from patronlens.operators.ranking import top_n_per_group

SEED = 42


def sampling_hash(seed: int, key: str = "id") -> Column:
    """Return a seeded hash of ``key``. The rows with the lowest hashes form a uniform sample."""
    return expr(f"xxhash64({seed:d}L, {quote_identifier(key)})")


def sample_rows(
    df: DataFrame, size: int = 50, seed: int = SEED, key: str = "id"
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all if there are fewer."""
    return df.orderBy(sampling_hash(seed, key), key).limit(size)


def sample_per_group(
    df: DataFrame, group_col: str, size: int, seed: int = SEED, key: str = "id"
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` rows per group.

    Adds ``weight``, the number of rows in the group that each sampled row represents.
    """
    sampled_df = top_n_per_group(
        df, [group_col], [sampling_hash(seed, key)], size, "_place", key
    ).drop("_place")
    weights_df = df.groupBy(group_col).agg(
        expr(f"count(*) / least(count(*), {size:d}) AS weight")
    )
    return null_safe_join(sampled_df, weights_df, [group_col], "inner")


def bernoulli_filter(
    size: int, total_rows: int, seed: int = SEED, key: str = "id"
) -> Column:
    """Return a predicate that keeps about ``size`` of ``total_rows`` rows, without a sort."""
    return pmod(sampling_hash(seed, key), lit(max(total_rows, 1))) < size


def inverse_weight_filter(weight: str, seed: int = SEED, key: str = "id") -> Column:
    """Return a predicate that keeps each row with probability ``1 / weight``.

    Each retained row then represents ``weight`` rows.
    """
    return pmod(sampling_hash(seed, key), 2**52) * col(weight) < 2**52

"""Many-to-one joins with size-checked broadcasts and skew handling for hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from patronlens.functions.expressions import quote_identifier, unique_column_name
from patronlens.sources.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
HOT_KEYS = 10_000
# A key with at most this many fact rows does not cause significant skew.
HARMLESS_FACTS = 10_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    at_most: int | None = None,
    row_weight: int = 1,
    frequency: str | None = None,
) -> DataFrame:
    """Null-safe join ``facts`` to ``lookup``, which must have one row per join key.

    A lookup within the size limit is broadcast. Otherwise, only its rows for the ``HOT_KEYS`` most
    frequent keys are broadcast, and the remaining, unskewed facts use a sort-merge join.

    Args:
        how: ``left`` or ``inner``.
        at_most: A known upper bound on the lookup's row count. If omitted, the rows are counted.
        row_weight: Size of the widest lookup row relative to a narrow row, for lookups with arrays.
        frequency: A lookup column holding the fact count per key. Use it only if keys missing from
            the lookup are rare. Avoids scanning the facts for hot keys, and skips the split if
            there are none.
    """
    broadcast_limit = MAX_BROADCAST_ROWS // max(row_weight, 1)
    if at_most is None or at_most > broadcast_limit:
        lookup = materialize(lookup)
        at_most = lookup.count()
    if at_most <= broadcast_limit:
        return null_safe_join(facts, broadcast(lookup), on, how)

    max_hot_keys = min(HOT_KEYS, max(broadcast_limit, 1))
    # Materialize the hot keys so that both join branches split the facts on the same key set.
    if frequency:
        hot_candidates = lookup.filter(col(frequency) > HARMLESS_FACTS)
        hot_lookup = materialize(
            hot_candidates.orderBy(desc(frequency)).limit(max_hot_keys)
        )
        if hot_lookup.isEmpty():
            return null_safe_join(facts, lookup.hint("merge"), on, how)
        hot_keys = broadcast(hot_lookup.select(*on))
        hot_joined = null_safe_join(facts, broadcast(hot_lookup), on, "inner")
    else:
        hot_keys = broadcast(materialize(_frequent_keys(facts, on, max_hot_keys)))
        hot_lookup = materialize(null_safe_join(lookup, hot_keys, on, "left_semi"))
        hot_facts = null_safe_join(facts, hot_keys, on, "left_semi")
        hot_joined = null_safe_join(hot_facts, broadcast(hot_lookup), on, how)
    remaining_facts = null_safe_join(facts, hot_keys, on, "left_anti")
    return hot_joined.unionByName(
        null_safe_join(remaining_facts, lookup.hint("merge"), on, how)
    )


def even_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    at_most: int,
    how: str = "left",
) -> DataFrame:
    """Join like ``lookup_join`` but without skew handling, so the facts are scanned only once."""
    strategy = "broadcast" if at_most <= MAX_BROADCAST_ROWS else "merge"
    return null_safe_join(facts, lookup.hint(strategy), on, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null matching null, keeping the join key columns of ``left``."""
    key_aliases = {
        name: unique_column_name(f"_right_{index}", left, right)
        for index, name in enumerate(on)
    }
    condition = " AND ".join(
        f"{quote_identifier(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def _frequent_keys(facts: DataFrame, on: Sequence[str], limit: int) -> DataFrame:
    key_counts = facts.groupBy(*on).agg(expr("count(*) AS _rows"))
    return key_counts.orderBy(desc("_rows")).limit(limit).select(*on)

"""Join operators that keep facts at their own grain.

Items, payments and reviews are independent one-to-many children of an order.
They are never joined to one another at raw grain: a child is reduced to the
parent's grain first (``join_rollup``) or used only as a membership test
(``restrict_to`` / ``orphans``, planned as semi and anti joins).

Keys compare as exact text and a NULL key never matches (SQL semantics).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def unique_lookup(table: DataFrame, key: str | Sequence[str], columns: Sequence[str], name: str) -> DataFrame:
    """The lookup side of a many-to-one join, with its uniqueness checked inside the plan.

    The table is aggregated by its key (which is the shuffle a sort-merge join
    would do anyway, so the check costs no extra job or exchange). When a key
    occurs more than once, evaluating the looked-up columns raises an error that
    names the table and the key: the query fails rather than multiplying rows.
    Rows with a NULL key are dropped, since they can never match.
    """
    keys = _keys(key)
    cols = [c for c in columns if c not in keys]
    present = table.where(_all_not_null(keys))
    grouped = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.any_value(c).alias(c) for c in cols]
    )
    message = F.concat(
        F.lit(f"duplicate key in {name} ({', '.join(keys)}): "),
        F.concat_ws(", ", *[F.col(k).cast("string") for k in keys]),
    )
    guard = F.col("__rows") > 1
    checked = [F.when(guard, F.raise_error(message)).otherwise(F.col(c)).alias(c) for c in cols]
    if not checked:
        checked_keys = [F.when(guard, F.raise_error(message)).otherwise(F.col(k)).alias(k) for k in keys]
        return grouped.select(*checked_keys)
    return grouped.select(*keys, *checked)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def repeated_key(table: DataFrame, key: str | Sequence[str], name: str) -> DataFrame:
    """One row with ``__problem``: a message naming a key that occurs more than once, or NULL."""
    keys = _keys(key)
    repeated = table.where(_all_not_null(keys)).groupBy(*keys).count().where("count > 1")
    found = F.concat_ws(", ", *[F.col(k).cast("string") for k in keys])
    message = F.concat(F.lit(f"duplicate key in {name} ({', '.join(keys)}): "), found)
    return repeated.agg(F.min(message).alias("__problem"))


def checked_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    columns: Sequence[str] | None = None,
    name: str = "lookup",
    right_on: str | None = None,
) -> DataFrame:
    """Many-to-one join that fails when the "one" side repeats a key.

    ``columns`` are the right-hand columns to bring over (default: all). With
    ``right_on`` the right key is renamed to the left key first. Both sides are
    joined as they are, so Spark can choose broadcast by measured size and split
    the partitions of a hot key. The keys are checked in an aggregate of their own,
    whose single row guards the result.
    """
    if right_on is not None:
        if not isinstance(on, str):
            raise ValueError("right_on needs a single left key")
        right = right.withColumnRenamed(right_on, on)
    keys = _keys(on)
    cols = [c for c in (columns if columns is not None else right.columns) if c not in keys]
    lookup = right.where(_all_not_null(keys)).select(*keys, *cols)
    joined = left.join(lookup, keys, how)
    guarded = joined.crossJoin(F.broadcast(repeated_key(right, keys, name)))
    problem = F.col("__problem")
    sound = F.when(problem.isNotNull(), F.raise_error(problem).cast("boolean")).otherwise(F.lit(True))
    return guarded.where(sound).drop("__problem")


def join_rollup(
    parent: DataFrame, child: DataFrame, on: str | Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Reduce a child to the parent's grain, then left-join it: parent rows never multiply."""
    keys = _keys(on)
    rolled = child.groupBy(*keys).agg(*aggs)
    return parent.join(rolled, keys, "left")


def restrict_to(child: DataFrame, parent: DataFrame, on: str | Sequence[str], parent_on: str | None = None) -> DataFrame:
    """Child rows whose key occurs in the parent (a semi join; rows never multiply)."""
    keys = _keys(on)
    if parent_on is not None:
        parent = parent.select(F.col(parent_on).alias(keys[0]))
    else:
        parent = parent.select(*keys)
    return child.join(parent, keys, "left_semi")


def orphans(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Child rows whose key matches no parent row; a NULL key is an orphan too."""
    parent_keys = parent.select(F.col(parent_on or on).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.join(parent_keys, F.col(on) == F.col("__parent_key"), "left_anti")

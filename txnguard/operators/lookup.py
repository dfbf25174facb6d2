"""Attach per-key values to a large table without sending a hot key's rows to one task.

A plain join by key shuffles all rows of a key to one task. Here the heaviest
keys of the large side with more than ``min_hot_rows`` rows, at most
``max_hot_keys`` of them, are found with a map-side combined count (this
covers every key holding more than 1/``max_hot_keys`` of the rows); their
values are broadcast and joined on the map side. Rows of hot keys, with or without
a value, then get a spread-out join key, and only the other keys are joined by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.session import shared_dir

MAX_HOT_KEYS = 10_000
MIN_HOT_ROWS = 100_000
# Tables whose values, printed as text, take up to this many bytes are broadcast whole.
BROADCAST_BYTES = 64 << 20


def attach(
    big: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    max_hot_keys: int = MAX_HOT_KEYS,
    min_hot_rows: int = MIN_HOT_ROWS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``table`` (at most one row per key, no NULL keys) to ``big`` on ``keys`` of the same types.

    ``how`` is 'inner' or 'left'. The result has the columns of ``big`` and then
    the value columns of ``table``. Which keys count as hot only affects speed,
    never the result; at most ``max_hot_keys`` keys are broadcast. A table of at
    most ``broadcast_bytes`` (measured after it is checkpointed) is broadcast
    whole instead, which leaves the large side unshuffled.
    """
    values = [c for c in table.columns if c not in keys]
    # The table is read three times below (hot-key cut, hot values, cold join);
    # it holds one row per key, so it is computed once and checkpointed.
    shared_dir(table.sparkSession)
    table = table.checkpoint(eager=True)
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct(*table.columns))))).first()[0] or 0
    if size <= broadcast_bytes:
        return big.join(F.broadcast(table), on=keys, how=how).select(*big.columns, *values)
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_lk_rows"))
    # The heaviest keys above min_hot_rows, at most max_hot_keys of them: every key
    # holding more than 1/max_hot_keys of the rows is among them.
    hot_keys = counts.filter(F.col("_lk_rows") > min_hot_rows).orderBy(F.desc("_lk_rows")).limit(max_hot_keys).select(*keys)
    hot_values = hot_keys.dropna().join(table.withColumn("_lk_found", F.lit(True)), on=keys, how="left").select(
        *[F.col(k).alias(f"_lk_hot_{k}") for k in keys],
        F.lit(True).alias("_lk_is_hot"),
        F.coalesce("_lk_found", F.lit(False)).alias("_lk_hot_hit"),
        *[F.col(v).alias(f"_lk_hv_{v}") for v in values],
    )
    matches = None
    for k in keys:
        cond = F.col(k) == F.col(f"_lk_hot_{k}")
        matches = cond if matches is None else matches & cond
    marked = big.join(F.broadcast(hot_values), matches, "left")
    # A NULL key matches nothing, so its rows are spread like those of a hot key.
    is_hot = F.coalesce(F.col("_lk_is_hot"), F.lit(False))
    for k in keys:
        is_hot = is_hot | F.isnull(k)
    # Cold rows and the table meet on (key, hash of the key); hot rows carry a NULL key and
    # a hash of the whole row, so they match nothing and are spread. A constant in place of
    # the key's hash would be optimised away, and with it the spreading.
    spread = marked.withColumns(
        {
            "_lk_hot": is_hot,
            **{f"_lk_k_{k}": F.when(~is_hot, F.col(k)) for k in keys},
            "_lk_salt": F.when(is_hot, F.xxhash64(*big.columns)).otherwise(F.xxhash64(*keys)),
        }
    )
    cold = table.select(
        *[F.col(k).alias(f"_lk_k_{k}") for k in keys],
        F.xxhash64(*keys).alias("_lk_salt"),
        F.lit(True).alias("_lk_cold_hit"),
        *[F.col(v).alias(f"_lk_cv_{v}") for v in values],
    )
    joined = spread.join(cold, on=[f"_lk_k_{k}" for k in keys] + ["_lk_salt"], how="left")
    out = joined.select(
        *big.columns,
        *[F.when(F.col("_lk_hot"), F.col(f"_lk_hv_{v}")).otherwise(F.col(f"_lk_cv_{v}")).alias(v) for v in values],
        F.coalesce("_lk_hot_hit", "_lk_cold_hit", F.lit(False)).alias("_lk_hit"),
    )
    if how == "inner":
        out = out.filter("_lk_hit")
    return out.drop("_lk_hit")

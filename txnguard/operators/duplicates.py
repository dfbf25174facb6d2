"""Find the first row of each event id, in a way that survives skewed ids.

A window ranked per id, or a join by id, would send every row of a hot id to
one task. Here hot ids are found from a map-side combined aggregate and
settled through a broadcast of bounded size; only the other ids are joined by
key. Rows whose id can never be ranked get a spread-out join key that matches
nothing, so they do not pile up on NULL either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.operators.ranking import rank_in_groups

ORDER_KEY = "_order_key"


def order_key(order: list[Column]) -> Column:
    """Struct that sorts like ``order``; the first column's NULLs sort last."""
    head, *rest = order
    fields = [head.isNull().alias("k0"), head.alias("k1")]
    fields += [c.alias(f"k{i + 2}") for i, c in enumerate(rest)]
    return F.struct(*fields)


MAX_HOT_KEYS = 10_000
MIN_HOT_ROWS = 100_000


def flag_later_rows(
    df: DataFrame,
    key: Column,
    order: list[Column],
    rankable: Column | None = None,
    unique_order: bool = False,
    flag: str = "_is_later",
    max_hot_keys: int = MAX_HOT_KEYS,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Add boolean ``flag``: true when an earlier row has the same non-NULL key.

    ``order`` lists the sort columns; the first sorts NULLs last. Rows where
    ``rankable`` is false are never flagged and never count as earlier rows.

    With ``unique_order`` (no two rows of a key share the whole order, as with
    topic or file positions) no row is ever sent to a task by a hot key:

    1. one partial (map-side combined) aggregate over the key and order
       columns gives each key's least order and row count;
    2. the heaviest keys with more than ``min_hot_rows`` rows, at most
       ``max_hot_keys`` of them, are hot (this covers every key holding more
       than 1/``max_hot_keys`` of the rows); their least orders are broadcast,
       their rows settled on the map side and spread by a row hash;
    3. the remaining keys are joined by key, each bringing a bounded number of
       rows to its task.

    Without ``unique_order`` exact copies must be told apart consistently, so
    rows are numbered once by the range-partitioned ranking pass (which also
    spreads a hot key over many tasks) and the numbering is checkpointed.
    """
    usable = key.isNotNull() if rankable is None else (key.isNotNull() & rankable)
    salt = F.xxhash64(*[F.col(c) for c in df.columns]).cast("string")
    if not unique_order:
        marked = df.withColumns(
            {
                "_jk_ranked": usable,
                "_jk_value": F.when(usable, key.cast("string")).otherwise(salt),
                **{f"_jk_o{i}": c for i, c in enumerate(order)},
            }
        )
        sort = [F.col("_jk_o0").asc_nulls_last()] + [F.col(f"_jk_o{i}").asc() for i in range(1, len(order))]
        ranked = rank_in_groups(marked, "_jk_value", sort, out="_jk_rank")
        later = F.col("_jk_ranked") & (F.col("_jk_rank") > 1)
        return ranked.withColumn(flag, later).select(*df.columns, flag)

    stats = (
        df.filter(usable)
        .select(F.lit(1).alias("_jk_side"), key.cast("string").alias("_jk_value"), order_key(order).alias(ORDER_KEY))
        .groupBy("_jk_side", "_jk_value")
        .agg(F.min(ORDER_KEY).alias("_first_key"), F.count(F.lit(1)).alias("_rows"))
    )
    # The heaviest keys above min_hot_rows, at most max_hot_keys of them: every key
    # holding more than 1/max_hot_keys of the rows is among them.
    hot = (
        stats.filter(F.col("_rows") > min_hot_rows)
        .orderBy(F.desc("_rows"))
        .limit(max_hot_keys)
        .select(F.col("_jk_value").alias("_hot_value"), F.col("_first_key").alias("_hot_first"))
    )
    # Hot keys may stay in the cold table: their rows carry salted keys and match nothing there.
    # Both branches read first key and count, so Spark shuffles the statistics once for both.
    cold = stats.select("_jk_side", "_jk_value", "_first_key", "_rows")

    marked = df.withColumns({ORDER_KEY: order_key(order), "_jk_ranked": usable})
    with_hot = marked.join(
        F.broadcast(hot), F.col("_jk_ranked") & (key.cast("string") == F.col("_hot_value")), "left"
    )
    is_hot = F.col("_hot_first").isNotNull()
    keyed = with_hot.withColumns(
        {
            "_jk_side": F.when(is_hot, F.lit(2)).when(F.col("_jk_ranked"), F.lit(1)).otherwise(F.lit(0)),
            "_jk_value": F.when(is_hot | ~F.col("_jk_ranked"), salt).otherwise(key.cast("string")),
        }
    )
    joined = keyed.join(cold, on=["_jk_side", "_jk_value"], how="left")
    first = F.coalesce(F.col("_hot_first"), F.col("_first_key"))
    later = F.coalesce(F.col("_jk_ranked") & (F.col(ORDER_KEY) != first) & (is_hot | (F.col("_rows") > 1)), F.lit(False))
    return joined.withColumn(flag, later).select(*df.columns, flag)

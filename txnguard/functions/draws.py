"""Repeatable pseudo-random draws from a hash of (seed, row key, purpose).

Unlike ``rand()``, a draw depends only on its inputs, so it is the same after a
task retry, an executor loss or any repartitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def draw_int(seed: int, key: Column, purpose: str, n: int) -> Column:
    """Integer in [0, n)."""
    return F.pmod(F.xxhash64(F.lit(seed), key, F.lit(purpose)), F.lit(n))


def draw_unit(seed: int, key: Column, purpose: str) -> Column:
    """Double in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit(seed), key, F.lit(purpose)), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def pick(values, index: Column) -> Column:
    """The value at 0-based ``index`` of a literal list."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def uuid4_text(seed: int, key: Column, purpose: str = "event_id") -> Column:
    """Lower-case version-4 UUID text built from an MD5 of the seed, key and purpose."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(purpose)))
    variant = F.lower(F.conv((F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4 + 8).cast("string"), 10, 16))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )

"""Records that travel as arrays: Spark deals out a row per part, and numpy works on all records of a part."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ``records`` holds those of one ``kind`` for one ``part``; ``totals`` are numbers to add up over all rows.
SCHEMA = "part int, kind string, records binary, totals array<double>"
_AT_ONCE = 1 << 20


def parts_for(df: DataFrame, records: int | None = None) -> int:
    """As many parts as Spark's shuffles have, or as ``records`` fill: every task sends a row to each part."""
    most = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return most if records is None else min(most, 1 + records // 100_000)


def pack(kind: str, records: np.ndarray, codes: np.ndarray, parts: int, totals: Iterable[float] | None = None) -> Iterator[pa.RecordBatch]:
    """Rows for the parts that the records' codes name; records of equal codes meet in one part."""
    for i in range(0, max(len(records), 1), _AT_ONCE):
        some = records[i : i + _AT_ONCE]
        place = (codes[i : i + _AT_ONCE] % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.uint32)
        sizes = np.bincount(place, minlength=parts)
        full = np.flatnonzero(sizes) if len(some) else np.zeros(1, np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes[full])]) * records.itemsize
        data = np.ascontiguousarray(some[np.argsort(place, kind="stable")]).view(np.uint8)
        yield pa.RecordBatch.from_arrays([
            pa.array(full.astype(np.int32)), pa.array([kind] * len(full)),
            pa.Array.from_buffers(pa.binary(), len(full), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]),
            pa.array([None if i or totals is None else [float(x) for x in totals], *[None] * (len(full) - 1)], pa.list_(pa.float64())),
        ], ["part", "kind", "records", "totals"])


def unpack(batches: Iterable[pa.RecordBatch], **kinds: np.dtype) -> list[np.ndarray]:
    """All records of each kind, in no fixed order."""
    found = {kind: [np.zeros(0, dtype)] for kind, dtype in kinds.items()}
    for b in batches:
        for kind, dtype in kinds.items():
            column = b.filter(pc.equal(b["kind"], kind))["records"].cast(pa.large_binary())
            if len(column):
                ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
                data = column.buffers()[2]
                if data is not None and ends[-1] > ends[0]:
                    found[kind].append(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(dtype))
    return [np.concatenate(x) for x in found.values()]


def meet(parts: int, *frames: DataFrame) -> DataFrame:
    """Bring the rows of each part into one task."""
    rows = frames[0]
    for other in frames[1:]:
        rows = rows.union(other)
    return rows.repartitionById(parts, F.col("part"))


def totals(df: DataFrame, n: int) -> list[float]:
    return [x or 0.0 for x in df.agg(*(F.sum(F.get("totals", F.lit(i))) for i in range(n))).first()]


def pack_rows(df: DataFrame, kind: str, dtype: np.dtype, by: str, parts: int, **constants: float) -> DataFrame:
    """Pack a table of numbers whose columns are named like the records' fields."""
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for b in batches:
            held, rows = [*held, b], rows + len(b)
            if rows >= _AT_ONCE:
                yield from packed(held, rows)
                held, rows = [], 0
        if rows:
            yield from packed(held, rows)

    def packed(held: list[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
        records = np.zeros(rows, dtype)
        for name in names:
            values = np.concatenate([b[name].to_numpy(zero_copy_only=False) for b in held])
            records[name] = values.view(np.uint64) if dtype[name] == np.uint64 else values
        for name, value in constants.items():
            records[name] = value
        return pack(kind, records, records[by], parts)

    return df.mapInArrow(run, SCHEMA)


def unpack_rows(df: DataFrame, kind: str, dtype: np.dtype, schema: str) -> DataFrame:
    """Records as a table with the fields that ``schema`` names."""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            records, = unpack([b], **{kind: dtype})
            for i in range(0, len(records), _AT_ONCE):
                yield pa.RecordBatch.from_arrays([_column(records[name][i : i + _AT_ONCE]) for name in names], names)

    return df.where(F.col("kind") == kind).mapInArrow(run, schema)


def collect_from(df: DataFrame, kind: str, dtype: np.dtype, field: str, least: float) -> np.ndarray:
    """The few records whose field reaches ``least``, in order of their first field."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            records, = unpack([b], **{kind: dtype})
            records = records[records[field] >= least]
            if len(records):
                yield from pack(kind, records, np.zeros(len(records), np.uint64), 1)

    records, = unpack(df.where(F.col("kind") == kind).mapInArrow(run, SCHEMA).toArrow().to_batches(), **{kind: dtype})
    return records[np.argsort(records[dtype.names[0]])]


def _column(values: np.ndarray) -> pa.Array:
    if values.ndim == 2:
        ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel().astype(np.float64)))
    values = np.ascontiguousarray(values)
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)

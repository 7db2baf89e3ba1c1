"""Compress vectors to a few bytes each: product quantisation in exact integers.

Components become integers, and a vector is cut into equal parts.  Each part has a
codebook, and a vector's code names the nearest entry for every part.  Codebooks
are learned over all vectors: in every round, tasks add up the parts nearest to
each entry, Spark adds the tasks' sums, and entries move to their parts' mean.

The results are the same on every machine and for every division of the rows,
because nothing is rounded: matrix products run on floating-point units, but on
limbs of the integers, small enough for every sum to stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import larder
from larder.session import new_folder, ship_package

#: Whole numbers up to here are exact in float64.
EXACT_BITS = 53
#: Vectors that are compared with a codebook at a time.
ROWS = 4096


class Compressed(NamedTuple):
    """``codes`` (``vec_id, label, code, error``) and the codebooks: part, entry, position."""

    codes: DataFrame
    codebooks: np.ndarray


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float arrays that add up to ``x``, each with ``bits`` fewer zeros at its end than the next.

    Every limb's values lie within ``2 ** (bits - 1)``; limb ``i`` counts ``2 ** (bits * i)``.
    """
    out = []
    while True:
        low = ((x + (1 << bits - 1)) & ((1 << bits) - 1)) - (1 << bits - 1)
        out.append(low.astype(np.float64))
        x = (x - low) >> bits
        if not x.any():
            return out


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` of int64 matrices, exact as long as the result fits int64."""
    bits = (EXACT_BITS - max(1, x.shape[1]).bit_length()) // 2 + 1
    out = np.zeros((len(x), len(y)), np.int64)
    others = limbs(y, bits)
    for i, a in enumerate(limbs(x, bits)):
        for j, b in enumerate(others):
            out += (a @ b.T).astype(np.int64) << bits * (i + j)
    return out


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest entries of every row, and its squared distance."""
    away = (entries ** 2).sum(axis=1) - 2 * products(x, entries)
    best = away.argmin(axis=1)
    return best, away[np.arange(len(x)), best] + (x ** 2).sum(axis=1)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 4,
             entries: int = 256, rounds: int = 4, scale: int = 1024) -> Compressed:
    """Learn codebooks over all vectors and encode every vector.

    A component ``x`` becomes ``floor(scale * x)``.  Each codebook starts as that part of the
    ``entries`` smallest keys' vectors (of all, if there are fewer) and moves ``rounds`` times.
    ``code`` has one byte for each part, ``error`` is the squared distance to the code's
    entries.  Ties go to the first entry.

    Dropped are vectors that are NULL or empty, hold a NULL or a non-finite component, or
    have another length than that of the smallest key.  Lengths that ``parts`` does not
    divide are filled up with zeros.  Components so large that squared distances would
    leave 64 bits are cut to the largest ones that do not.  Extra columns are ignored, an
    empty table gives no codes.  Rows with one key are all encoded.
    """
    if not 1 <= entries <= 256:
        raise ValueError("an entry's number takes one byte: use 1 to 256 entries")
    spark = vectors.sparkSession
    ship_package(spark, larder)
    kind = vectors.schema[label].dataType.simpleString()
    x = F.col(vector).cast("array<double>")
    good = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).alias("label"), x.alias("x")) \
        .where("size(x) > 0 and forall(x, v -> v is not null and abs(v) < double('infinity'))")
    first = good.select("x").orderBy("vec_id", "x").limit(entries).collect()
    if not first:
        return Compressed(spark.createDataFrame([], f"vec_id long, label {kind}, code binary, error long"), np.zeros((parts, 0, 0), np.int64))
    size = len(first[0].x)
    width = -(-size // parts)
    most = 2.0 ** ((62 - (parts * width).bit_length()) // 2 - 1)

    def whole(values: np.ndarray) -> np.ndarray:
        """Integers by vector, filled up to equal parts."""
        out = np.zeros((len(values) // size, parts * width), np.int32)
        with np.errstate(over="ignore"):
            out[:, :size] = np.clip(np.floor(values * scale), -most, most - 1).reshape(-1, size)
        return out

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole(batch.column("x").flatten().to_numpy())
            ends = np.arange(len(rows) + 1, dtype=np.int32) * (4 * parts * width)
            packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), packed], ["vec_id", "label", "x"])

    # Each round reads the vectors again, so they are stored as packed integers once.
    folder = new_folder(spark, "packed-vectors")
    good.where(F.size("x") == size).mapInArrow(pack, f"vec_id long, label {kind}, x binary").write.parquet(folder)
    packed = spark.read.parquet(folder)
    same = [r.x for r in first if len(r.x) == size]
    books = whole(np.array(same).reshape(-1)).astype(np.int64).reshape(len(same), parts, width).transpose(1, 0, 2).copy()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                some = batch.slice(at, ROWS)
                joined = b"".join(v.as_buffer() for v in some.column("x"))
                yield some, np.frombuffer(joined, np.int32).reshape(-1, parts, width).astype(np.int64)

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for _, rows in chunks(batches):
                for p in range(parts):
                    best = nearest(rows[:, p], books[p])[0]
                    np.add.at(total[p], best, rows[:, p])
                    count[p] += np.bincount(best, minlength=books.shape[1])
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
                                             ["part", "entry", "n", "total"])

        sums = packed.select("x").mapInArrow(add_up, "part long, entry long, n long, total array<long>")
        # One row for each entry that is in use, whatever the number of vectors.
        moved = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width))).toArrow()
        part, entry, n, *total = (c.to_numpy() for c in moved.columns)
        books = books.copy()
        books[part, entry] = np.stack(total, axis=1) // n[:, None] if len(n) else books[part, entry]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in chunks(batches):
            best, away = zip(*(nearest(rows[:, p], books[p]) for p in range(parts)))
            code = [row.tobytes() for row in np.stack(best, axis=1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(code, pa.binary()), pa.array(sum(away))],
                                             ["vec_id", "label", "code", "error"])

    return Compressed(packed.mapInArrow(encode, f"vec_id long, label {kind}, code binary, error long"), books)

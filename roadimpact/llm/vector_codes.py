"""Compresses vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Components become whole numbers.  A block of vectors keeps, for each dimension, a
dictionary of the distinct numbers in it, and each vector the places of its numbers
there.  In every round the squared differences between a dictionary and the
codebook's entries are tabulated once; a part's distance to all entries is then a
sum of looked-up table rows.  The blocks are stored, so that the rounds read
places and not vectors.

Null vectors, and vectors with null or non-finite components, are left out.  Where
fewer vectors than entries are usable, the codebooks are smaller.  Rows that share
a ``vec_id`` are coded one by one.  Components are held within 16,384, so that
distances of up to 500 dimensions fit 64 bits; sums over a label that don't fit are
null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadimpact.llm.vectors import usable_vectors, whole_numbers
from roadimpact.session import new_work_dir

SCALE = 4096.0
LIMIT = 2 ** 26
#: Components in a block.
BLOCK_SIZE = 2 ** 20


def blocks(vectors: DataFrame, size: int, column: str) -> DataFrame:
    """Stored blocks of vectors: ids, labels, and for each dimension its numbers and every vector's place in them."""

    def encode(found: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(found).combine_chunks().to_batches()[0]
        numbers = whole_numbers(block.column(2), size, SCALE, LIMIT)
        known = [np.unique(numbers[:, i], return_inverse=True) for i in range(size)]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column(k)) for k in (0, 1)]
            + [pa.array([[numbers for numbers, _ in known]], pa.list_(pa.list_(pa.int64()))),
               pa.array([[places.astype("<i4").tobytes() for _, places in known]], pa.list_(pa.binary()))],
            ["vec_ids", "labels", "numbers", "places"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0
        for batch in batches:
            found.append(batch)
            rows += len(batch)
            if rows * size >= BLOCK_SIZE:
                yield encode(found)
                found, rows = [], 0
        if rows:
            yield encode(found)

    kinds = [vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")]
    path = new_work_dir(vectors.sparkSession, "vector-blocks")
    (vectors.select("vec_id", "label", column)
     .mapInArrow(gather, f"vec_ids array<{kinds[0]}>, labels array<{kinds[1]}>, numbers array<array<long>>, "
                         "places array<binary>").write.parquet(path))
    return vectors.sparkSession.read.parquet(path)


def nearest(numbers: list, places: list[bytes], codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part of each vector of a block, and its squared distance.

    ``codebooks`` has the shape (parts, entries, dimensions of a part).
    """
    parts, entries, width = codebooks.shape
    chosen, distances = [], []
    for part in range(parts):
        total = 0
        for i in range(width):
            at = part * width + i
            table = (np.asarray(numbers[at])[:, None] - codebooks[part, :, i]) ** 2
            total = total + table[np.frombuffer(places[at], "<i4")]
        best = total.argmin(axis=1)  # the first of equal ones
        chosen.append(best)
        distances.append(total[np.arange(len(total)), best])
    return np.array(chosen), np.array(distances)


def improved(stored: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for numbers, places in zip(batch.column(0), batch.column(1)):
                numbers, places = numbers.as_py(), places.as_py()
                chosen, _ = nearest(numbers, places, codebooks)
                for part in range(parts):
                    sums[part, :, width] += np.bincount(chosen[part], minlength=entries)
                    for i in range(width):
                        at = part * width + i
                        # How often each number meets each entry; whole sums stay exact.
                        met = np.bincount(np.frombuffer(places[at], "<i4") * entries + chosen[part],
                                          minlength=len(numbers[at]) * entries).reshape(-1, entries)
                        sums[part, :, i] += np.asarray(numbers[at]) @ met
        used = np.flatnonzero(sums[:, :, width].ravel())
        yield pa.RecordBatch.from_pydict({"entry": pa.array(used, pa.int32()),
                                          "sums": pa.array(list(sums.reshape(-1, width + 1)[used]), pa.list_(pa.int64()))})

    found = stored.select("numbers", "places").mapInArrow(add_up, "entry int, sums array<long>")
    totals = found.groupBy("entry").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)])
    better = codebooks.copy().reshape(-1, width)
    for entry, *sums, count in totals.collect():
        better[entry] = [total // count for total in sums]
    return better.reshape(codebooks.shape)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
             column: str = "embedding") -> DataFrame:
    """``vec_id, label, code, error, codebooks_sha256`` of each usable vector.

    The codebooks start as the vectors with the smallest ids and are improved
    ``rounds`` times.  ``code`` holds two hex digits for each part, ``error`` is the
    squared distance between a vector and what its code stands for.  Dimensions
    must be a multiple of ``parts``.
    """
    if entries > 256:
        raise ValueError("two hex digits tell at most 256 entries apart")
    usable, size = usable_vectors(vectors, column)
    kinds = [vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")]
    schema = f"vec_id {kinds[0]}, label {kinds[1]}, code string, error long, codebooks_sha256 string"
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    if size % parts:
        raise ValueError(f"vectors of {size} dimensions can't be cut into {parts} equal parts")
    first = usable.select("vec_id", column).orderBy(F.asc_nulls_last("vec_id"), column).limit(entries).collect()
    numbers = whole_numbers(pa.array([row[column] for row in first], pa.list_(pa.float64())), size, SCALE, LIMIT)
    codebooks = np.ascontiguousarray(numbers.reshape(len(first), parts, -1).swapaxes(0, 1))
    stored = blocks(usable, size, column)
    for _ in range(rounds):
        codebooks = improved(stored, codebooks)
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, numbers, places in zip(*batch.columns):
                chosen, distances = nearest(numbers.as_py(), places.as_py(), codebooks)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids.values, "label": labels.values,
                    "code": pa.array([row.tobytes().hex() for row in chosen.T.astype(np.uint8)]),
                    "error": pa.array(distances.sum(axis=0)),
                    "codebooks_sha256": pa.array([checksum] * len(ids.values))})

    return stored.mapInArrow(code, schema)


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``, the sum of the errors of all vectors with the same label; nulls are one label."""
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(totals, codes["label"].eqNullSafe(totals["of_label"])).drop("of_label")

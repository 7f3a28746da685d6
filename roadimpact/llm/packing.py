"""Packs tokenized documents into as few fixed-length training sequences as possible.

Each document becomes its token ids and one separator.  Only documents longer
than a sequence are cut, into full pieces and a rest.  The pieces are dealt out
to blocks of bounded size by a hash.  Each block is packed by best fit, longest
piece first, and then improved by local search: pieces move between underfull
sequences, or change places one for one or two for one, whenever that raises
the sum of squared fills.  Full sequences get fuller at the cost of the
emptiest, until these hold nothing.

A null or empty text is a piece that holds the separator alone.  Rows that are
equal in all columns are packed as separate documents.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadimpact.llm.word_bpe import word_tokenizer
from roadimpact.session import new_work_dir

#: Pieces packed together; each block leaves about one sequence that isn't full.
BLOCK_PIECES = 5000


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, separator: int = 0,
                     keep_ids: bool = False) -> DataFrame:
    """One row for each piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(shared.value), separator.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = tokenizer.encode(text) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((row, piece, start // 4, len(part) // 4, zlib.crc32(part), part))
            if not rows:
                continue
            row, piece, start, length, crc, ids = zip(*rows)
            columns = {"doc_id": batch.column(0).take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                       "ids_crc32": pa.array(crc, pa.int64())}
            if keep_ids:
                offsets = np.cumsum([0, *length], dtype=np.int32)
                columns["ids"] = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_gap = defaultdict(list)
    gaps = 0  # bit g is set if a bin has exactly g tokens of room
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = gaps >> lengths[item]
        if fitting:
            gap = (fitting & -fitting).bit_length() - 1 + lengths[item]
            place = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, place = capacity, len(bins)
            bins.append([])
        bins[place].append(item)
        by_gap[gap - lengths[item]].append(place)
        gaps |= 1 << gap - lengths[item]
    return bins


class Donors:
    """Items of the emptier bins, found by length."""

    def __init__(self):
        self.items = defaultdict(set)  # length -> (bin, item)
        self.lengths = 0  # bit n is set if an item of length n is there

    def add(self, length: int, place: int, item: int) -> None:
        self.items[length].add((place, item))
        self.lengths |= 1 << length

    def remove(self, length: int, place: int, item: int) -> None:
        self.items[length].discard((place, item))
        if not self.items[length]:
            self.lengths &= ~(1 << length)

    def longest(self, at_most: int) -> int:
        """The largest length up to ``at_most``, or 0."""
        return max((self.lengths & (2 << at_most) - 1).bit_length() - 1, 0)


def fill_up(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search until no exchange helps or no fewer bins are possible.

    Fuller bins take from emptier ones: a piece for nothing, a longer piece for
    one or two shorter ones, or two pieces for one.  What the fuller bin gains the
    emptier one loses, so squared fill rises with each step and the search ends.
    """
    fewest = -(-sum(lengths) // capacity)
    fill = [sum(lengths[i] for i in items) for items in bins]
    improved = True
    while improved and len(bins) > fewest:
        improved = False
        order = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=lambda b: -fill[b])
        donors = Donors()
        for b in order:
            for i in bins[b]:
                donors.add(lengths[i], b, i)
        for taker in order:
            for i in bins[taker]:
                donors.remove(lengths[i], taker, i)
            while gap := capacity - fill[taker]:
                gain, given, taken = best_exchange(bins, lengths, taker, gap, donors, order[-1])
                if gain <= 0:
                    break
                giver = taken[0][0]
                for _, i in taken:
                    donors.remove(lengths[i], giver, i)
                    bins[giver].remove(i)
                    bins[taker].append(i)
                for i in given:
                    bins[taker].remove(i)
                    bins[giver].append(i)
                    donors.add(lengths[i], giver, i)
                fill[taker] += gain
                fill[giver] -= gain
                improved = True
        kept = [b for b in range(len(bins)) if bins[b]]
        bins, fill = [bins[b] for b in kept], [fill[b] for b in kept]
    return bins


def best_exchange(bins: list[list[int]], lengths: list[int], taker: int, gap: int, donors: Donors,
                  emptiest: int) -> tuple[int, tuple[int, ...], list[tuple[int, int]]]:
    """The exchange that fills most of the gap: its gain, the items given and the (bin, item) pairs taken."""
    own = bins[taker]
    offers = [(), *((i,) for i in own), *((i, j) for n, i in enumerate(own) for j in own[:n])]
    best = (0, (), [])
    for given in offers:
        size = sum(lengths[i] for i in given)
        length = donors.longest(size + gap)
        if length - size > best[0]:
            best = (length - size, given, [next(iter(donors.items[length]))])
        if best[0] == gap:
            return best
    if emptiest != taker:
        pairs = [(lengths[i] + lengths[j], i, j) for n, i in enumerate(bins[emptiest]) for j in bins[emptiest][:n]]
        for i in own:
            for size, one, other in pairs:
                if best[0] < size - lengths[i] <= gap:
                    best = (size - lengths[i], (i,), [(emptiest, one), (emptiest, other)])
    return best


def pack(pieces: DataFrame, capacity: int, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the piece's place in its sequence, to rows with a ``length``.

    ``pieces`` is read twice, so it should be stored.  Only ids and lengths are
    sent to the packing tasks; each of them gets about ``block_pieces`` rows.
    """
    blocks = pieces.where(F.col("length") < capacity).count() // block_pieces + 1
    own = ["doc_id", "piece", "start", "length", "ids_crc32"]
    rows = pieces.select(*own)

    def pack_block(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].tolist()
        bins = fill_up(best_fit(lengths, capacity), lengths, capacity)
        places = [(item, number) for number, items in enumerate(bins) for item in items]
        items, numbers = map(list, zip(*places))
        out = group.drop(columns="block").iloc[items].copy()
        out["sequence_id"] = (key[0] << 32) + np.array(numbers, np.int64)
        out["offset"] = out.groupby("sequence_id")["length"].cumsum() - out["length"]
        return out

    full = (rows.where(F.col("length") == capacity)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in full.schema)
    packed = (rows.where(F.col("length") < capacity)
              .withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
              .groupBy("block").applyInPandas(pack_block, schema))
    return packed.unionByName(full)


def training_sequences(docs: DataFrame, placed: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """The token ids of each sequence, ``sequence_id, ids``, for documents whose places are known.

    ``placed`` is what ``pack_documents`` gave for ``docs``; their ids must be
    unique and not null.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        pieces = tokenized_pieces(docs, file.read(), capacity, keep_ids=True)
    return (pieces.select("doc_id", "piece", "ids").join(placed, ["doc_id", "piece"]).groupBy("sequence_id")
            .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda part: part["ids"]))
                 .alias("ids")))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Packs the documents' ``text``: one row for each piece, with its checksum, sequence and offset."""
    with open(tokenizer_path, encoding="utf-8") as file:
        pieces = tokenized_pieces(docs, file.read(), capacity)
    spark = docs.sparkSession
    path = new_work_dir(spark, "token-pieces")
    pieces.write.mode("overwrite").parquet(path)
    return pack(spark.read.parquet(path), capacity)

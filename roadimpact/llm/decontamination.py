"""Finds benchmark items in training documents, copied or paraphrased.

Benchmark items are cut into passages.  Their TF-IDF vectors, with document
frequencies from the whole collection, are reduced to a latent space by randomised
singular value decomposition: words that go together in passages lie close in it,
so a window of a document can be near a passage without sharing all its words.
Windows near a passage by cosine in that space make its item a candidate.  So do
windows that hold half of a passage's weight word by word, whatever the space has
kept of it.  Two windows in a row hold any whole passage between them, so a
verbatim copy always is a candidate.  A candidate counts if the longest common
subsequence of its words and the document's covers most of the item, or a good part
of the item and of its answer alike.

An item's answer is what follows its last question mark, or else its last
sentence.  Null and empty items, documents without text and documents without an
id that match nothing give no rows.  Words are compared without regard to A-Z
case and punctuation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words of a benchmark passage, and of a document's window; windows start every half length.
PASSAGE, WINDOW = 48, 64
#: Dimensions of the latent space, or half as many as there are passages if that is less.
RANK = 128
#: Directions followed beyond the rank while the space is sought, and rounds of that search.
SPARE, ROUNDS = 16, 4
#: Items searched for in one pass over the documents, which bounds what is sent to the tasks.
ITEMS_PER_PASS = 4000
#: Words in more than this share of documents carry no weight, but for each passage's rarest.
COMMON, RAREST = 0.05, 8
#: Words in no more documents than this count as rare in any collection.
FEW_DOCUMENTS = 20
#: Least cosine in latent space, and least weight of the window's shared words against the passage's.
COSINE, WEIGHT = 0.5, 0.5
#: Share of a passage's squared length that makes a candidate at any cosine: half, less what rounding may take.
HELD = 0.499
#: Share of an item's words that makes a copy, and share of both item and answer that makes a paraphrase.
COPY, PARAPHRASE = 0.8, 0.6
SIGNS = b".,;:!?\"'()[]"


def plain_words(text: bytes | None) -> list[bytes]:
    return text.lower().translate(None, SIGNS).split() if text else []


def answer_start(text: bytes) -> int:
    """Number of words before the item's answer."""
    body = text.rstrip(SIGNS + b" \t\n\x0b\x0c\r")
    cut = body.rfind(b"?") + 1 or max(body.rfind(sign) for sign in (b". ", b".\n")) + 1
    return len(plain_words(text[:cut]))


def common_length(one: list[bytes], other: list[bytes]) -> int:
    """Length of the longest common subsequence, a bit of a long number for each word of ``one``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(one)) - 1
    for word in other:
        met = row & places.get(word, 0)
        row = (row + met | row - met) & full
    return len(one) - row.bit_count()


@dataclass
class Item:
    item_id: int
    words: list[bytes]
    answer: int


@dataclass
class Index:
    """What the tasks need to search for the items of one pass."""

    items: list[Item]
    owner: np.ndarray  # item of each passage
    features: dict[bytes, int]
    weights: np.ndarray  # inverse document frequency of each feature
    basis: np.ndarray  # latent coordinates of each feature
    latent: np.ndarray  # unit vector of each passage
    energy: np.ndarray  # squared length of each passage
    holders: list[np.ndarray]  # passages that hold each feature


def document_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> tuple[Counter, int]:
    """In how many documents each benchmark word occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, wanted = Counter(), shared.value
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(wanted.intersection(plain_words(text)))
            seen[None] += len(batch)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                             names=["word", "n"])

    found = (docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
             .groupBy("word").agg(F.sum("n")).collect())
    frequencies = Counter({None if word is None else bytes(word): n for word, n in found})
    return frequencies, frequencies.pop(None, 0)


def latent_basis(spark: SparkSession, passages: list[list[int]], weights: np.ndarray) -> np.ndarray:
    """Main right singular vectors of the passages' vectors, as columns.

    Random directions are multiplied by the passages' matrix and its transpose, task
    by task, until they span the main ones; a small decomposition then parts these.
    """
    rank = min(RANK, math.ceil(len(passages) / 2))
    width = min(rank + SPARE, len(passages), len(weights))
    table = spark.createDataFrame([(own,) for own in passages], "own array<int>")
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(len(weights), width)))[0]
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast((weights, basis))

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            weights, basis = shared.value
            sums, met = np.zeros(basis.shape), np.zeros(len(basis), bool)
            for batch in batches:
                for own in batch.column(0).to_pylist():
                    sums[own] += np.outer(weights[own], weights[own] @ basis[own])
                    met[own] = True
            rows = np.flatnonzero(met)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * basis.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.ListArray.from_arrays(ends, sums[rows].ravel())],
                                             names=["feature", "products"])

        total = Summarizer.sum(array_to_vector("products"))
        found = (table.mapInArrow(multiply, "feature long, products array<double>").groupBy("feature")
                 .agg(total.alias("total")).select("feature", vector_to_array("total").alias("total")).toArrow())
        products = np.zeros(basis.shape)
        products[found["feature"].to_numpy()] = found["total"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        squares, parts = np.linalg.eigh(basis.T @ products)
        main = basis @ parts[:, ::-1][:, :rank]
        basis = np.linalg.qr(products)[0]
    return main.astype(np.float32)


def build_index(docs: DataFrame, items: list[Item]) -> Index:
    passages = [(number, item.words[start:start + PASSAGE]) for number, item in enumerate(items)
                for start in range(0, max(len(item.words) - PASSAGE // 2, 1), PASSAGE)]
    frequencies, n_docs = document_frequencies(docs, {word for item in items for word in item.words})
    chosen = set()
    for _, words in passages:
        by_rarity = sorted(set(words), key=lambda word: (frequencies[word], word))
        chosen.update(by_rarity[:RAREST])
        chosen.update(word for word in by_rarity if frequencies[word] <= max(COMMON * n_docs, FEW_DOCUMENTS))
    features = {word: number for number, word in enumerate(sorted(chosen))}
    weights = np.array([math.log((1 + n_docs) / (1 + frequencies[word])) + 0.1 for word in features], np.float32)
    rows = [sorted({features[word] for word in words if word in features}) for _, words in passages]
    basis = latent_basis(docs.sparkSession, rows, weights)
    latent = np.stack([weights[own] @ basis[own] for own in rows])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    holders = [[] for _ in features]
    for number, own in enumerate(rows):
        for feature in own:
            holders[feature].append(number)
    return Index(items, np.array([number for number, _ in passages]), features, weights, basis, latent,
                 np.array([np.square(weights[own]).sum() for own in rows]), [np.array(own) for own in holders])


def candidates(words: list[bytes], index: Index) -> set[tuple[int, int]]:
    """Items with a passage close to a window or half in it, and the windows' first words."""
    at = [i for i, word in enumerate(words) if word in index.features]
    if not at:
        return set()
    own = np.array([index.features[words[i]] for i in at])
    weights = index.weights[own]
    starts = np.arange(0, max(len(words) - WINDOW // 2, 1), WINDOW // 2)
    low, high = np.searchsorted(at, starts), np.searchsorted(at, starts + WINDOW)
    energy = np.append(0, np.cumsum(np.square(weights, dtype=np.float64)))
    energy = energy[high] - energy[low]
    heavy = energy >= WEIGHT ** 2 * index.energy.min()
    found = set()
    for start, first, last, weight in zip(starts[heavy].tolist(), low[heavy], high[heavy], energy[heavy]):
        vector = weights[first:last] @ index.basis[own[first:last]]
        near = index.latent @ vector >= COSINE * np.linalg.norm(vector)
        holders = [index.holders[feature] for feature in own[first:last].tolist()]
        shared = np.bincount(np.concatenate(holders), np.repeat(np.square(weights[first:last]), list(map(len, holders))),
                             len(near))
        near |= shared >= HELD * index.energy
        found.update((int(item), start) for item in index.owner[near & (weight >= WEIGHT ** 2 * index.energy)])
    return found


def covered(words: list[bytes], start: int, item: Item, features: dict[bytes, int]) -> tuple[float, float, int]:
    """Shares of the item and of its answer found in order near a window, and where that begins."""
    place = {word: i for i, word in reversed(list(enumerate(item.words))) if word in features}
    shifts = sorted(i - place[word] for i, word in enumerate(words[start:start + WINDOW], start) if word in place)
    if not shifts:
        return 0.0, 0.0, 0
    slack = len(item.words) // 8 + 2
    begin = max(shifts[len(shifts) // 2] - slack, 0)
    near = words[begin:begin + len(item.words) + 2 * slack]
    answer = item.words[item.answer:]
    return (common_length(item.words, near) / len(item.words),
            common_length(answer, near) / len(answer) if answer else 1.0, begin)


def leaks_in(text: bytes | None, index: Index) -> dict[int, tuple[float, float, int]]:
    """The items that a text gives away, with the best shares of item and answer."""
    words, best = plain_words(text), {}
    for number, start in candidates(words, index):
        found = covered(words, start, index.items[number], index.features)
        share, answer, _ = found
        if (share >= COPY or min(share, answer) >= PARAPHRASE) and found > best.get(number, (0.0,)):
            best[number] = found
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, item_share, answer_share, first_word`` for each document and item it holds."""
    benchmark = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("length(text) > 0")
    passes = max(1, math.ceil(benchmark.count() / ITEMS_PER_PASS))
    schema = "doc_id long, item_id long, item_share double, answer_share double, first_word long"
    parts = []
    for number in range(passes):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        items = [Item(row.item_id, words, answer_start(bytes(row.text)))
                 for row in sorted(rows, key=lambda row: (row.item_id is None, row.item_id, row.text))
                 if (words := plain_words(bytes(row.text)))]
        if items:
            shared = docs.sparkSession.sparkContext.broadcast(build_index(docs, items))

            def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                index = shared.value
                for batch in batches:
                    found = [(doc_id, index.items[number].item_id, *shares)
                             for doc_id, text in zip(*(column.to_pylist() for column in batch.columns))
                             for number, shares in leaks_in(text, index).items()]
                    if found:
                        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64())
                        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)],
                                                         names=["doc_id", "item_id", "item_share", "answer_share", "first_word"])

            parts.append(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(search, schema))
    return reduce(DataFrame.unionByName, parts, docs.sparkSession.createDataFrame([], schema))

"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of its letter n-grams, hashed to a
fixed width.  Document frequencies come from all training texts; the centroids
come from clustering a bounded sample of them, language by language.  A text
gets the language of its nearest centroid by cosine, and is rejected when even
that centroid is farther than training texts of its length ever are.

Texts that are null or hold no letter get the language ``und`` with score 0 and
are rejected.  With no training text at all, so does every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Width of the vectors: hashed pairs of letters come first, triples after them.
PAIRS, TRIPLES = 2048, 6144
WIDTH = PAIRS + TRIPLES
#: A text is rejected below this share of the least cosine seen in training at its length.
REJECT_SHARE = 0.5
LENGTH_CLASSES = 24
#: Texts of fewer n-grams than 2 to this power are never rejected by distance: it says little about them.
SHORT_CLASSES = 7

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    weights: np.ndarray  # inverse document frequency of each feature
    centroids: np.ndarray  # one unit vector a row
    languages: list[str]  # language of each centroid
    floors: np.ndarray  # least accepted cosine by length class


def count_grams(text: str) -> np.ndarray:
    """How often each hashed pair and triple of letters occurs; other characters count as one blank."""
    codes = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    blank = codes == 32
    codes = codes[~(blank & np.roll(blank, 1)) | (np.arange(len(codes)) == 0)].astype(np.uint32)
    pairs = codes[:-1] * 257 + codes[1:]
    triples = (pairs[:-1] * 257 + codes[2:]) * np.uint32(2654435761) >> np.uint32(8)
    pairs = pairs * np.uint32(2654435761) >> np.uint32(8)
    return np.bincount(np.concatenate([pairs % PAIRS, PAIRS + triples % TRIPLES]), minlength=WIDTH)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def vector(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return unit(np.log1p(counts) * weights).astype(np.float32)


def length_class(counts: np.ndarray) -> int:
    return min(int(counts.sum()).bit_length(), LENGTH_CLASSES - 1)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def document_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequencies over every text; tasks send one sum for each feature."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(WIDTH, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if has_letter(text):
                    seen += count_grams(text) > 0
                    n += 1
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(WIDTH), -1)), pa.array(np.append(seen, n))],
                                             names=["feature", "n"])

    found = texts.mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect()
    seen = np.zeros(WIDTH + 1)
    for feature, n in found:
        seen[feature] = n
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.01


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; the first centres are rows far from those already taken."""
    nearest, centres = np.full(len(vectors), -np.inf), []
    pick = int(np.argmax(vectors @ vectors.mean(axis=0)))
    for _ in range(min(clusters, len(vectors))):
        centres.append(vectors[pick])
        nearest = np.maximum(nearest, vectors @ vectors[pick])
        # the farther tail holds single odd texts, so take one from its middle
        pick = int(np.argsort(nearest)[len(nearest) // 20])
    centres = np.stack(centres)
    for _ in range(rounds):
        own = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) for i in range(len(centres))])
        centres = unit(sums[np.linalg.norm(sums, axis=1) > 0])
    return centres


def fit(labelled: DataFrame, sample_per_language: int = 1500, clusters: int = 6) -> LanguageModel:
    """Learns from the columns ``text`` and ``lang``; rows without text or language are left out.

    The document frequencies use every row.  The centroids use about
    ``sample_per_language`` rows of each language, picked by a hash of the text and each text once.
    A centroid that attracts more sampled texts of another language than of its
    own, as mislabelled texts make them, is dropped.  A quarter of the sample is
    kept out of the clustering and shows how far from its centroid a text may lie.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    weights = document_weights(labelled.select("text"))
    share = {lang: sample_per_language / n for lang, n in labelled.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel(weights, np.zeros((0, WIDTH), np.float32), [], np.zeros(LENGTH_CLASSES))
    rates = labelled.sparkSession.createDataFrame(list(share.items()), "lang string, share double")
    draw = F.pmod(F.xxhash64("text", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    sample = (labelled.join(F.broadcast(rates), "lang")  # one row for each language
              .where(draw < F.col("share")).dropDuplicates(["lang", "text"])
              .select("lang", "text", (F.pmod(F.xxhash64("text"), F.lit(4)) > 0).alias("clustered")))

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        chosen = group[group["clustered"] | (not group["clustered"].any())]
        rows = [vector(count_grams(text), weights) for text in chosen["text"] if has_letter(text)]
        found = cluster(np.stack(rows), clusters) if rows else []
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [row.tolist() for row in found]})

    found = sample.groupBy("lang").applyInPandas(centroids, "lang string, centre array<float>").collect()
    found = sorted(found, key=lambda row: (row.lang, row.centre))
    model = LanguageModel(weights, np.array([row.centre for row in found], np.float32).reshape(-1, WIDTH),
                          [row.lang for row in found], np.zeros(LENGTH_CLASSES))
    if not found:
        return model

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text, clustered in zip(*(column.to_pylist() for column in batch.columns)):
                if has_letter(text):
                    counts = count_grams(text)
                    near = model.centroids @ vector(counts, weights)
                    rows.append((lang, int(np.argmax(near)), length_class(counts), None if clustered else float(near.max())))
            if rows:
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                                 names=["lang", "centroid", "length", "cosine"])

    placed = (sample.mapInArrow(nearest, "lang string, centroid long, length long, cosine double")
              .groupBy("lang", "centroid", "length").agg(F.count("*").alias("n"), F.min("cosine").alias("least"))
              .toPandas())
    votes = placed.groupby(["centroid", "lang"])["n"].sum()
    keep = [i for i, lang in enumerate(model.languages)
            if i in votes.index.get_level_values(0) and votes[i].idxmax() == lang]
    least = placed.groupby("length")["least"].min().dropna()
    floors = np.full(LENGTH_CLASSES, least.min() if len(least) else 0.0)
    floors[least.index] = least
    if keep:
        model.centroids, model.languages = model.centroids[keep], [model.languages[i] for i in keep]
    floors[:SHORT_CLASSES] = 0
    model.floors = floors * REJECT_SHARE
    return model


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                  out_col: str = "language") -> DataFrame:
    """Adds a struct of ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted``; only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few centroids for each language

    def judge(text: str | None) -> tuple[str, float, bool]:
        model = shared.value
        if not model.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False
        counts = count_grams(text)
        near = model.centroids @ vector(counts, model.weights)
        best = int(np.argmax(near))
        score = min(max(float(near[best]), 0.0), 1.0)
        return model.languages[best], score, score >= model.floors[length_class(counts)]

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(text) for text in texts], columns=["lang_pred", "score", "accepted"])

    return docs.withColumn(out_col, language(F.col(text_col)))

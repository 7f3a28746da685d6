"""Document fingerprints from closed syncmers.

A k-mer of the UTF-8 bytes is a closed syncmer if the smallest hash among its
inner substrings is the first or the last.  Whether a k-mer is chosen depends on
nothing around it, so two texts choose the same anchors wherever they agree,
however the rest differs.  A fingerprint keeps the anchors with the smallest
hashes, in text order.  The likeness of two fingerprints estimates the share of
anchors that the texts have in common at matching places: shared anchors count
only along the longest run that keeps their order in both.

Equal texts have equal fingerprints.  Null and empty texts have the empty
fingerprint, which is like itself (1) and like nothing else (0).  Texts shorter
than a k-mer are one anchor.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Inner substrings are 8 bytes, one machine word; a k-mer is two of them side by side.
INNER = 8
KMER = 2 * INNER
#: Anchors kept in a fingerprint.
ANCHORS = 128
#: Bytes looked at together, so that memory doesn't follow the text's length.
BLOCK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that their order is as good as random."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def syncmers(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and 32-bit hashes of the closed syncmers of at least ``KMER`` bytes."""
    padded = np.frombuffer(text, np.uint8)
    inner = mix(np.lib.stride_tricks.as_strided(padded, (len(padded) - INNER + 1, INNER), (1, 1))
                .copy().view("<u8").ravel())
    last = len(inner) - INNER  # start of the last k-mer
    least = inner
    for step in (1, 2, 4):  # minimum of 8 inner substrings in a row
        least = np.minimum(least[:-step], least[step:])
    first, end = inner[:last], inner[INNER:]
    at = np.flatnonzero((first <= np.minimum(least[:last], end)) | (end <= least[:last]))
    return at, (mix(first[at] + mix(end[at])) >> np.uint64(32)).astype("<u4")


def fingerprint(text: bytes | None, size: int = ANCHORS) -> str:
    """The ``size`` least distinct anchor hashes in the order of their first places, in base 64."""
    if not text:
        return ""
    text = text.ljust(KMER, b"\xff")
    hashes, places = np.empty(0, "<u4"), np.empty(0, np.int64)
    for start in range(0, max(len(text) - KMER + 1, 1), BLOCK):
        at, found = syncmers(text[start:start + BLOCK + KMER - 1])
        found, first = np.unique(np.concatenate([hashes, found]), return_index=True)
        hashes, places = found[:size], np.concatenate([places, at + start])[first[:size]]
    if not len(hashes):  # a short text may have no syncmer
        hashes = mix(np.frombuffer(text[:INNER], "<u8")).astype("<u4")
        places = np.zeros(1, np.int64)
    return base64.b64encode(hashes[np.argsort(places, kind="stable")].tobytes()).decode()


def in_order(places: list[int]) -> int:
    """Length of the longest increasing run picked from ``places``."""
    ends: list[int] = []
    for place in places:
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)


def likeness(one: str | None, other: str | None, size: int = ANCHORS) -> float:
    """Estimated share of common anchors, 0 to 1."""
    if not one or not other or one == other:
        return float((one or "") == (other or ""))
    a, b = (np.frombuffer(base64.b64decode(x), "<u4") for x in (one, other))
    # Among the least hashes of both together, a hash that both texts have is in both fingerprints.
    union = np.union1d(a, b)[:size]
    shared, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    kept = shared <= union[-1]
    if not kept.any():
        return 0.0
    return in_order(at_b[kept][np.argsort(at_a[kept])].tolist()) / len(union)


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of a string column."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


def likeness_of(one: Column, other: Column) -> Column:
    """The likeness of two fingerprint columns."""

    @F.pandas_udf("double")
    def likenesses(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([likeness(a, b) for a, b in zip(ones, others)], dtype="float64")

    return likenesses(one, other)

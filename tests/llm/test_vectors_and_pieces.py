"""Whitening, vector codes and sentencepiece encoding against plain versions, with odd rows."""

import hashlib
import math

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from roadimpact.llm import piece_bpe, vector_codes, whitening
from roadimpact.llm.text import tokenizer_file

VECTORS = "vec_id long, embedding array<float>, label int"


def made_up_vectors(n=300, size=16, seed=0, shift=0.0):
    """Vectors with copies, and with null, infinite, short and absent ones (made up for the test)."""
    rng = np.random.default_rng(seed)
    good = (rng.normal(size=(n, size)) * np.linspace(0.1, 1, size) + shift).astype(np.float32)
    rows = [(int(i), [float(c) for c in row], [None, 1, 2][i % 3]) for i, row in zip(rng.permutation(n) + 5, good)]
    rows += [(1000 + k, rows[0][1], 1) for k in range(100)] + [rows[3], rows[3]]
    whole = list(rows)
    rows += [(0, None, 1), (1, [math.nan] * size, 1), (2, [0.0] * (size - 1) + [math.inf], None),
             (3, [None] + [0.0] * (size - 1), 2), (2000, [1.0], 2), (4, [], 2)]
    return rows, whole


def test_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    values = np.array([9, 5 + 1e-9, 5, 5 - 1e-11, 3, 3, 3, *np.linspace(1, 1e-6, 33)], np.longdouble)
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14
    # Single values come out to double precision, clusters as the space they span.
    first = turn[:, 0] * np.sign(float(turn[:, 0] @ vectors[:, 0]))
    assert np.abs(first - vectors[:, 0]).max() < 1e-15


@pytest.mark.parametrize("shift", [0.0, 3000.0])
def test_whitening_equals_a_plain_version(spark, shift):
    rows, whole = made_up_vectors(shift=shift)
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    numbers = {i: [math.floor(256 * c) for c in vector] for i, vector, _ in whole}
    distinct = np.array(sorted(set(map(tuple, numbers.values()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * len(whole)
    for row in found:
        x, k = np.array(numbers[row.vec_id]), -row.component
        assert row.n == n and row.deviation == sum(int(d) ** 2 for d in n * x - sums)
        plain = (x - sums / n) @ vectors[:, k] / math.sqrt(values[k])
        assert abs(row.whitened) == pytest.approx(abs(plain), rel=1e-8, abs=1e-9)
        assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and row.identity_error < 1e-9


def test_whitening_of_vectors_without_spread(spark):
    def rows_of(*vectors):
        return whitening.whiten(spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], VECTORS)).collect()

    assert rows_of() == rows_of(None) == rows_of([1.0, 2.0], [1.0, 2.0]) == []
    line = rows_of([0.0, 1.0], [1.0, 1.0])
    assert [(r.component, abs(round(r.whitened, 9)), r.explained) for r in line] == [(1, 1.0, 1.0)] * 2
    far = rows_of([1e30, 0.0], [-1e30, 0.0], [0.0, 1.0])
    assert len(far) == 6 and all(math.isfinite(r.whitened) for r in far) and far[0].deviation is None


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    numbers = np.array([[math.floor(4096 * c) for c in row[1]] for row in rows]).reshape(len(rows), parts, -1)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1]))[:entries]
    books = [[list(numbers[i, part]) for i in order] for part in range(parts)]

    def assign():
        gaps = [[[sum((int(a) - int(b)) ** 2 for a, b in zip(row[part], entry)) for entry in books[part]]
                 for part in range(parts)] for row in numbers]
        return [[g.index(min(g)) for g in row] for row in gaps], [sum(map(min, row)) for row in gaps]

    for _ in range(rounds):
        chosen, _ = assign()
        for part in range(parts):
            for entry in range(len(books[part])):
                members = [row[part] for row, c in zip(numbers, chosen) if c[part] == entry]
                if members:
                    books[part][entry] = [int(sum(map(int, column))) // len(members) for column in zip(*members)]
    chosen, errors = assign()
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    return chosen, errors, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n, block", [(300, 2 ** 20), (300, 160), (4, 160)])
def test_codes_equal_a_plain_version(spark, monkeypatch, n, block):
    monkeypatch.setattr(vector_codes, "BLOCK_SIZE", block)
    rows, whole = made_up_vectors(n)
    coded = vector_codes.compress(spark.createDataFrame(rows, VECTORS).repartition(3))
    found = sorted(tuple(r) for r in vector_codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256").collect())
    chosen, errors, checksum = plain_codes(whole, 8, 16, 6)
    by_label = {label: sum(e for e, r in zip(errors, whole) if r[2] == label) for label in (None, 1, 2)}
    assert found == sorted((r[0], bytes(c).hex(), e, by_label[r[2]], checksum)
                           for r, c, e in zip(whole, chosen, errors))


def test_no_vectors_have_no_codes(spark):
    for rows in ([], [(1, None, 1)]):
        coded = vector_codes.compress(spark.createDataFrame(rows, VECTORS))
        assert vector_codes.with_label_errors(coded).collect() == []


# Made-up texts: blanks and marks in a row, bytes outside the vocabulary, names of special tokens.
ODD = [None, "", " ", "   ", "▁", " ▁a ▁▁b", "a  b\tc\n\n d", "<s></s><unk><0x41>", "日本 語𝒳𝒴 \x00﻿", "é́ﬁÅ½", "x" * 5000,
       "ab" * 300 + "日" * 300, "!!!!!!....    ", "1234567 12.5", "word " * 3000]


def test_pieces_equal_the_library(spark, sf_small):
    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1 - i, text) for i, text in enumerate(ODD)], "doc_id long, text string"))
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    found = piece_bpe.with_pieces(docs.repartition(4), tokenizer_file("piece_bpe_32k.model"), keep=True).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id])
        assert row.ids == ids and row.n_tokens == len(ids) and row.agrees
        assert row.decoded == library.decode(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()


def test_random_signs_equal_the_library():
    encoder = piece_bpe.PieceEncoder(tokenizer_file("piece_bpe_32k.model"))
    signs = [" ", "  ", "▁", "a", "b", "the", "ing", "日", "\n", "\t", "é", "😀", "<s>", "\x00", "12", "...", "́"]
    rng = np.random.default_rng(2)
    for length in rng.integers(1, 30, 3000):
        text = "".join(signs[i] for i in rng.integers(0, len(signs), length))
        assert encoder.encode(text) == encoder.library.encode(text)


def test_words_are_merged_once_whatever_signs_follow():
    encoder = piece_bpe.PieceEncoder(tokenizer_file("piece_bpe_32k.model"))
    words, signs = ["onthe", "ranedly", "shation", "über"], [",", ".", "!?", ")", ""]
    text = " ".join(word + sign for word in words for sign in signs)
    assert encoder.encode(text) == encoder.library.encode(text)
    assert set(encoder.seen) == {"▁" + word for word in words} | set(signs) - {""}

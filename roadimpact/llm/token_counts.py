"""Counts the tokens of each document under a unigram vocabulary, without producing the tokens.

A text is cut before each blank into chunks that start with the word mark; a
chunk's best segmentation is the one with the largest sum of piece scores.
An Aho-Corasick automaton lists all vocabulary pieces in a chunk in one pass,
and dynamic programming carries only the best score and its piece count.  Ties
are settled as the ``tokenizers`` library's Unigram model does: of equal
scores, the path whose last piece starts first wins.

A null or empty text has no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadimpact.llm.text import Memo

WORD_MARK = "▁"
#: How far below the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str) -> tuple[tuple[tuple[str, float], ...], bool]:
    """Pieces with their scores, and whether unknown characters fall back to byte tokens."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in ids
                   if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                           or model.is_unused(i)))
    return pieces, any(model.is_byte(i) for i in ids)


class UnigramCounter:
    """Counts the pieces of the best segmentation of a text."""

    def __init__(self, pieces: tuple[tuple[str, float], ...], byte_fallback: bool):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.singles = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown_score = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.seen = Memo(self.count_chunk)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        chunks = text.replace(WORD_MARK, " ").split(" ")
        if not chunks[0]:
            chunks = chunks[1:]
        self.seen.trim()
        return sum(map(self.seen.__getitem__, chunks))

    def count_chunk(self, chunk: str) -> int:
        chunk = WORD_MARK + chunk
        ending: list[list[tuple[int, float]]] = [[] for _ in chunk]
        for end, match in self.automaton.iter(chunk):
            ending[end].append(match)
        best, pieces, after_unknown = [0.0], [0], [False]
        for end, char in enumerate(chunk):
            top, count, unknown = None, 0, False
            for length, score in ending[end]:  # longest first
                start = end + 1 - length
                if top is None or best[start] + score > top:
                    top, count = best[start] + score, pieces[start] + 1
            if char not in self.singles and (top is None or best[end] + self.unknown_score > top):
                top, unknown = best[end] + self.unknown_score, True
                if self.byte_fallback:
                    count = pieces[end] + len(char.encode())
                else:  # neighbouring unknown characters make one token
                    count = pieces[end] + (not after_unknown[end])
            best.append(top)
            pieces.append(count)
            after_unknown.append(unknown)
        return pieces[-1]


@lru_cache(maxsize=1)
def counter(pieces: tuple[tuple[str, float], ...], byte_fallback: bool) -> UnigramCounter:
    """One counter for each Python worker, kept from task to task."""
    return UnigramCounter(pieces, byte_fallback)


def with_token_counts(docs: DataFrame, vocabulary_path: str, text_col: str = "text",
                      out_col: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of ``text_col``; all other columns stay as they are."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(*vocabulary.value)
        for texts in batches:
            yield pd.Series([tokens.count(text) for text in texts], dtype="int64")

    return docs.withColumn(out_col, count(F.col(text_col)))

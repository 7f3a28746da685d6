"""Encodes texts with merge-type sentencepiece vocabularies, and decodes them again.

A text starts as single characters.  An agenda holds all adjacent pairs whose
concatenation is a vocabulary piece, best score first and, of equal scores, the
leftmost first; taking a pair from it joins the two and proposes the new symbol's
pairs with its neighbours.  Characters that no piece holds become byte tokens.

Where no piece goes on after a word with the next blank, as is usual, words can't
influence each other.  Nor can a word and the signs around it, where no piece holds
both.  Each is then merged once and remembered, however it is combined.

The ``sentencepiece`` library normalises and decodes.  It also encodes each text
once more: ``agrees`` tells whether it gives the same ids.  A null or empty text
has no tokens.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadimpact.llm.text import Memo

WORD_MARK = "▁"
#: Characters of a part whose agenda is a plain list; a longer one gets a heap.
SHORT = 40
#: Parts of texts that a worker remembers, at some 200 bytes each.
REMEMBERED = 1_000_000
#: Groups of characters that texts are cut between; all smaller groups count as one.
GROUPS = 8
#: Rank of pairs that no piece joins.
NEVER = 2 ** 31


class PieceEncoder:
    """Encodes texts to the ids of a vocabulary file's pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        self.bytes = [i for i in ids if library.is_byte(i)]
        if len(self.bytes) != 256 or any(library.is_unused(i) for i in ids):
            raise ValueError("the vocabulary needs a token for each byte, and no unused pieces")
        self.ids = {library.id_to_piece(i): i for i in ids
                    if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: places[score] for piece, score in scores.items()}
        self.pairs = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.digits = [str(i) for i in ids]
        self.parts = self.parts_pattern()
        self.seen = Memo(self.merge, limit=REMEMBERED)

    def parts_pattern(self) -> re.Pattern:
        """Finds the parts of a text that no piece reaches across."""
        if any(pair[0] != WORD_MARK and pair[1] == WORD_MARK for pair in self.pairs):
            return re.compile(r"(?s).+")  # pieces go on into the next word
        groups: list[set[str]] = []  # of characters that are neighbours in some piece, directly or through others
        for pair in self.pairs:
            joined = [group for group in groups if not group.isdisjoint(pair)]
            groups = [group for group in groups if group.isdisjoint(pair)]
            groups.append(set(pair).difference(WORD_MARK).union(*joined))
        groups = sorted(filter(None, groups), key=len, reverse=True)
        groups[GROUPS:] = filter(None, [set().union(*groups[GROUPS:])])
        runs = "".join(f"{WORD_MARK}*[{re.escape(''.join(sorted(group)))}]+|" for group in groups)
        return re.compile(f"(?s){runs}{WORD_MARK}+|.")

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        self.seen.trim()
        parts = self.parts.findall(self.library.normalize(text))
        return array("i", b"".join(map(self.seen.__getitem__, parts))).tolist()

    def merge(self, part: str) -> bytes:
        """Ids of one part of a text, as 32-bit numbers; a long part is cut between neighbours in no piece."""
        if len(part) <= SHORT:
            return array("i", self.merge_short(part)).tobytes()
        pairs, start, blocks = self.pairs, 0, []
        for end in range(1, len(part) + 1):
            if part[end - 1:end + 1] not in pairs:  # so is the last character alone
                blocks.append(part[start:end])
                start = end
        if len(blocks) == 1:
            return array("i", self.merge_long(part)).tobytes()
        return b"".join([self.seen[block] for block in blocks])

    def merge_short(self, part: str) -> list[int]:
        """The agenda is a plain list of the ranks of all pairs; its first minimum is the next pair."""
        rank_of, symbols = self.ranks.get, list(part)
        agenda = [rank_of(left + right, NEVER) for left, right in pairwise(part)]
        while agenda and (rank := min(agenda)) < NEVER:
            at = agenda.index(rank)
            symbols[at] = joined = symbols[at] + symbols.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = rank_of(joined + symbols[at + 1], NEVER)
            if at:
                agenda[at - 1] = rank_of(symbols[at - 1] + joined, NEVER)
        return self.ids_of(symbols)

    def ids_of(self, symbols: list[str]) -> list[int]:
        try:
            return [self.ids[symbol] for symbol in symbols]
        except KeyError:
            return [i for symbol in symbols for i in
                    ([self.ids[symbol]] if symbol in self.ids else [self.bytes[byte] for byte in symbol.encode()])]

    def merge_long(self, part: str) -> list[int]:
        rank_of, length = self.ranks.get, len(part)
        ends = list(range(1, length + 1))  # end of the symbol that starts here
        before = list(range(-1, length))  # start of the symbol before the one that starts here
        ranks = [rank_of(part[i:i + 2], -1) for i in range(length - 1)] + [-1]  # of each symbol joined to the next
        agenda = [rank * length + left for left, rank in enumerate(ranks) if rank >= 0]
        heapify(agenda)
        while agenda:
            rank, left = divmod(heappop(agenda), length)
            if ranks[left] != rank:
                continue  # one of the two has been joined to another symbol since
            right = ends[left]
            end = ends[left] = ends[right]
            ranks[right] = ranks[left] = -1
            if end < length:
                before[end] = left
                ranks[left] = rank = rank_of(part[left:ends[end]], -1)
                if rank >= 0:
                    heappush(agenda, rank * length + left)
            if left:
                left = before[left]
                ranks[left] = rank = rank_of(part[left:end], -1)
                if rank >= 0:
                    heappush(agenda, rank * length + left)
        symbols, start = [], 0
        while start < length:
            symbols.append(part[start:ends[start]])
            start = ends[start]
        return self.ids_of(symbols)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return PieceEncoder(path)


def with_pieces(docs: DataFrame, path: str, keep: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, agrees`` of each text and, if asked for, ``ids`` and ``decoded``.

    ``path`` is a vocabulary file that all executors can open.  The first checksum
    is that of the decimal ids, joined by commas.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py()
                ids = encoder.encode(text)
                decoded = encoder.library.decode(ids) if ids else ""
                digits = ",".join([encoder.digits[i] for i in ids])
                rows.append((len(ids), hashlib.sha256(digits.encode()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest(), ids == encoder.library.encode(text or ""),
                             *([ids, decoded] if keep else [])))
            if rows:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    kinds = [pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.list_(pa.int32()), pa.string()]
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "agrees"] + ["ids", "decoded"] * keep
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, "
              "decoded_sha256 string, agrees boolean" + ", ids array<int>, decoded string" * keep)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, schema)

"""A fast path for byte-pair tokenizers that mark word ends, lower-case text and drop white space.

Such a tokenizer never merges across white space, so a text's ids are its
words' ids in a row, and each worker remembers the ids of the words it has met.
New words of ASCII or Latin-1 letters, digits and signs are merged by
``tiktoken``; all others, and texts that hold a special token's brackets, go
through the ``tokenizers`` library whole.  Both give the same ids.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roadimpact.llm.text import Memo

#: Stands for the word-end mark; this byte is never part of UTF-8.
WORD_END = b"\xff"
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
#: How the tokenizer splits a word of such characters.
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    signs = {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
    assert set(ByteLevel.alphabet()) == set(signs)
    return signs


class WordTokenizer:
    """Encodes UTF-8 texts to little-endian 32-bit ids, without special tokens around them."""

    def __init__(self, tokenizer_json: str):
        from tiktoken._tiktoken import CoreBPE

        self.whole = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        mark, signs = settings["model"]["end_of_word_suffix"], byte_signs()
        special = {token["content"] for token in settings["added_tokens"]}
        tokens = {}
        for token, number in settings["model"]["vocab"].items():
            if token not in special:
                ends = token.endswith(mark) and token != mark
                tokens[bytes(signs[c] for c in token.removesuffix(mark if ends else ""))
                       + WORD_END * ends] = number
        # Single bytes come first; then a last byte joins its mark; then merges by rank.
        last = {token for token in tokens if len(token) == 2 and token.endswith(WORD_END)}
        merged = sorted((token for token in tokens if len(token) > 1), key=lambda t: (t not in last, tokens[t]))
        order = [bytes([byte]) for byte in range(256)] + merged
        self.ids = [tokens.get(token, 0).to_bytes(4, "little") for token in order]
        self.merges = CoreBPE({token: rank for rank, token in enumerate(order)}, {}, r"[\s\S]+")
        self.seen = Memo(self.encode_word)

    def encode(self, text: bytes | None) -> bytes:
        if not text:
            return b""
        if b"<|" in text:
            return self.encode_whole(text)
        self.seen.trim()
        return b"".join(map(self.seen.__getitem__, text.lower().split()))

    def encode_whole(self, text: bytes) -> bytes:
        return np.array(self.whole.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def encode_word(self, word: bytes) -> bytes:
        plain = word.decode()
        if not PLAIN_WORD.fullmatch(plain):
            return self.encode_whole(word)
        return b"".join([self.ids[rank] for part in PARTS.findall(plain.lower())
                         for rank in self.merges.encode_single_piece(part.encode() + WORD_END)])


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept from task to task."""
    return WordTokenizer(tokenizer_json)

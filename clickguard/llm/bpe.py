"""Byte-level BPE encoding and decoding as a tree reduction.

A piece of text is encoded in halves, and the halves' tokens are joined. Most
joins change nothing; otherwise a window around the border is encoded again and
grows until its outer tokens fit their neighbours. A sequence whose neighbouring
tokens all fit is the one that greedy merging gives for the whole: two tokens fit
if merging the bytes of just these two leaves them apart. So a join never needs
to look at more than the tokens around the border, and a long piece costs little
more than its length. Decoding joins the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from clickguard.llm.common import map_rows

#: How texts are split into pieces that are encoded on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries that a memo holds before it starts anew.
MEMO = 600_000
#: Bytes that are merged directly, and ids that are decoded at once.
LEAF = 2
DECODE_LEAF = 65_536

_NEVER = 1 << 62


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


class Memo(dict):
    """Results of a function by argument, emptied when it holds ``limit``."""

    def __init__(self, function, limit: int = MEMO):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


class Codec:
    """Encoder and decoder for the ranks of one vocabulary."""

    def __init__(self, ranks: bytes, pattern: str = PIECES):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.pieces = regex.compile(pattern)
        self.fits = Memo(self._fits)
        self.windows = Memo(self.merge)
        self.known = Memo(lambda piece: tuple(self.encode_piece(piece.encode())))
        self.words = Memo(self._word)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Greedy merging of neighbouring parts, lowest rank first. For short pieces."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        costs = [ranks.get(piece[i:i + 2], _NEVER) for i in range(len(piece) - 1)]
        while costs and (low := min(costs)) < _NEVER:
            i = costs.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = ranks.get(parts[i - 1] + parts[i], _NEVER)
            if i < len(costs):
                costs[i] = ranks.get(parts[i] + parts[i + 1], _NEVER)
        return tuple([ranks[p] for p in parts])

    def _fits(self, pair: tuple[int, int]) -> bool:
        return self.merge(self.tokens[pair[0]] + self.tokens[pair[1]]) == pair

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of two encoded neighbours' bytes together; ``left`` is extended.

        The window starts as the two tokens at the border. It takes in further
        tokens on the left until its first one fits what is left there, and
        then moves right for as long as its last one does not fit.
        """
        tokens, fits = self.tokens, self.fits
        at = 0
        while left and at < len(right) and not fits[left[-1], right[at]]:
            window = tokens[left.pop()] + tokens[right[at]]
            at += 1
            found = self.windows[window]
            while left and not fits[left[-1], found[0]]:
                window = tokens[left.pop()] + window
                found = self.windows[window]
            left += found
        left += right[at:]
        return left

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece: its halves are encoded, then joined."""
        if len(piece) <= LEAF:
            return list(self.merge(piece))
        half = len(piece) // 2
        return self.join(self.encode_piece(piece[:half]), self.encode_piece(piece[half:]))

    def _ids(self, text: str) -> bytes:
        ids, known = [], self.known
        for piece in self.pieces.findall(text):
            ids += known[piece] if len(piece) <= 32 else self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        return self._ids(" " + word)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers.

        A single space between two characters that are not white space always
        begins a piece, so texts with no other use of spaces are encoded word
        by word and repeated words are looked up.
        """
        words = text.split(" ")
        if len(words) == 1 or any(not w or w[0].isspace() or w[-1].isspace() for w in words):
            return self._ids(text)
        remembered = self.words
        first = self._ids(words[0])
        del words[0]
        return first + b"".join([remembered[w] if len(w) <= 64 else self._word(w) for w in words])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids, joined up the tree of halves."""
        if len(ids) > DECODE_LEAF:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def codec(ranks: bytes, pattern: str = PIECES) -> Codec:
    """A codec that a worker keeps, with the words it knows, from one task to the next."""
    return Codec(ranks, pattern)


def encode(docs: DataFrame, ranks_path: str | None = None, pattern: str = PIECES) -> DataFrame:
    """``doc_id`` and ``ids`` of every text: token ids as little-endian unsigned 32-bit integers.

    ``ranks_path`` is a rank file on the driver (by default the byte-level one
    under ``TOKENIZER_DIR``); its content, a fixed size, goes to the executors.
    A null text counts as empty and has no ids.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        own = codec(ranks.value, pattern)
        for doc_id, text in texts:
            yield doc_id, own.encode(text or "")

    return map_rows(docs, ["doc_id", "text"], "doc_id BIGINT, ids BINARY", rows)


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``bytes`` that the ids of :func:`encode` stand for."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(path))

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        own = codec(ranks.value)
        for doc_id, ids in found:
            yield doc_id, ids, own.decode(np.frombuffer(ids or b"", "<u4"))

    return map_rows(encoded, ["doc_id", "ids"], "doc_id BIGINT, ids BINARY, bytes BINARY", rows)

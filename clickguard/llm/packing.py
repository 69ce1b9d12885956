"""Packing of tokenised documents into training sequences of several lengths.

Documents are cut into full windows of the longest length, and what remains is
routed to the shortest window length that holds it. Windows are filled from the
longest length down: each takes one document of its own length and fills its gap
with documents of shorter lengths, of which the last is cut to fit. Every window
so ends up full. Windows are then dealt to step groups with nearly equal numbers
of tokens. All this happens within a partition, block by block, so no document
is shuffled and a task holds one block.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickguard.llm.common import map_rows

#: The longest sequence; the others are its halves, quarters and so on.
WINDOW = 4096
#: The id that ends a document.
END_ID = 2
#: Tokens that a task gathers before it packs them, and tokens in a step group.
BLOCK = 1 << 20
STEP = 1 << 17
#: Words whose ids a task remembers.
MEMO = 1_200_000


class Piece(NamedTuple):
    """``length`` tokens of a document, from its token ``start`` on."""

    length: int
    doc: int
    start: int


def window_length(length: int) -> int:
    """The shortest window length, a power of two, that holds ``length`` tokens."""
    return 1 << (length - 1).bit_length()


def pack(pieces: list[Piece], longest: int = WINDOW) -> list[list[Piece]]:
    """Full windows, each a power of two long, that hold every token of ``pieces`` once.

    No piece may exceed ``longest``. Pieces are cut only where no uncut one fits
    a gap. What is left when no piece remains is cut into windows of falling
    lengths.
    """
    waiting = sorted(pieces)
    windows = []
    while waiting:
        window = [waiting.pop()]
        size = window_length(window[0].length)
        gap = size - window[0].length
        while gap and waiting:
            at = bisect_right(waiting, (gap, float("inf")))
            if at:
                piece = waiting.pop(at - 1)
            else:
                shortest = waiting.pop(0)
                piece = shortest._replace(length=gap)
                insort(waiting, Piece(shortest.length - gap, shortest.doc, shortest.start + gap))
            window.append(piece)
            gap -= piece.length
        windows += [window] if not gap else _cut(window, size)
    return windows


def _cut(window: list[Piece], size: int) -> list[list[Piece]]:
    """The pieces of a window that is not full, cut into full ones of falling lengths."""
    out, left = [], sum(p.length for p in window)
    pieces = window[::-1]
    while left:
        while size > left:
            size //= 2
        gap, part = size, []
        while gap:
            piece = pieces.pop()
            if piece.length > gap:
                pieces.append(Piece(piece.length - gap, piece.doc, piece.start + gap))
                piece = piece._replace(length=gap)
            part.append(piece)
            gap -= piece.length
        out.append(part)
        left -= size
    return out


def step_groups(lengths: list[int], step: int = STEP) -> list[int]:
    """A group for each window: the longest first, each to the group with the fewest tokens."""
    groups = [(0, k) for k in range(max(1, round(sum(lengths) / step)))]
    out = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        tokens, k = groups[0]
        heapq.heapreplace(groups, (tokens + lengths[i], k))
        out[i] = k
    return out


#: How the quick way of :class:`WordIds` expects a tokenizer to treat texts, but for its pattern.
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_SPLIT = {"type": "Split", "behavior": "Removed", "invert": True}
#: Latin letters, digits and signs, which NFC leaves alone and whose lower case doesn't depend on their neighbours.
_LATIN = re.compile(r"[!-~\u00a1-\u024f]+")


def piece_pattern(definition: str) -> regex.Pattern | None:
    """The pattern by which a tokenizer splits texts, with a space as one more piece; None if it does more than that."""
    parts = json.loads(definition)
    normalizer, splitter = parts["normalizer"] or {}, parts["pre_tokenizer"] or {}
    first, *others = splitter.get("pretokenizers") or [{}]
    pattern = dict(first).pop("pattern", {}).get("Regex")
    if (not pattern or normalizer.get("normalizers") != _NORMALIZERS
            or {k: v for k, v in first.items() if k != "pattern"} != _SPLIT
            or [(o["type"], o.get("add_prefix_space"), o.get("use_regex")) for o in others] != [("ByteLevel", False, False)]):
        return None
    return regex.compile(f"{pattern}| ")


class Pieces(dict):
    """Token ids of lower-case pieces of words; each is merged when it is first asked for."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        self.merge = tokenizer.model.tokenize
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, piece: str) -> bytes:
        tokens = self.merge(piece if piece.isascii() else self.as_bytes(piece)[0][0])
        self[piece] = ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids


class WordIds:
    """Token ids of texts, looked up word by word.

    For tokenizers that drop white space and never join words across it. Arrow
    numbers the distinct words of many texts, each new one is tokenised once, and
    the texts' ids are put together from their words' numbers. Latin words are
    split into pieces here if the tokenizer's definition allows it, which is
    quicker than its own splitter and gives the same pieces.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.pattern = piece_pattern(definition)
        self.known: dict[str, bytes] = {}
        self.pieces = Pieces(self.tokenizer)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary.to_pylist()
        if len(self.known) > MEMO:
            self.known.clear()
            self.pieces.clear()
        self._learn([w for w in words if w not in self.known])
        ids = pa.array([self.known[w] for w in words], pa.large_binary()).take(numbered.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]

    def _learn(self, words: list[str]) -> None:
        latin = [w for w in words if _LATIN.fullmatch(w)] if self.pattern else []
        for at in range(0, len(latin), 4096):
            self._learn_latin(latin[at:at + 4096])
        others = [w for w in words if w not in self.known]
        for at in range(0, len(others), 4096):
            some = others[at:at + 4096]
            for word, found in zip(some, self.tokenizer.encode_batch(some, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, "<u4").tobytes()

    def _learn_latin(self, words: list[str]) -> None:
        pieces, ids, word = self.pieces, [], b""
        for piece in self.pattern.findall(" ".join(words).lower()):
            if piece == " ":
                ids.append(word)
                word = b""
            else:
                word += pieces[piece]
        self.known.update(zip(words, [*ids, word]))


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """A lookup that a worker keeps, with the words it knows, from one task to the next."""
    return WordIds(definition)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None,
                   longest: int = WINDOW) -> DataFrame:
    """Where each document's tokens lie in the packed sequences, one row for each piece.

    ``doc_id``, ``start`` (tokens of the document before the piece), ``ids`` (the
    piece's token ids as little-endian unsigned 32-bit integers), ``doc_tokens``
    (all of the document's, with the id that ends it), ``sequence_id``, ``offset``
    in that sequence, ``sequence_tokens`` and ``step_group``. A null text counts
    as empty and has the ending id only. Repeated rows are packed each on its own.

    ``tokenizer_path`` is a tokenizer definition on the driver (by default the
    word-level one under ``TOKENIZER_DIR``); its content, a fixed size, goes to
    the executors.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], "<u4").tobytes()

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of = word_ids(definition.value)
        # Sequence and group numbers are unique over all partitions.
        first = TaskContext.get().partitionId() << 36
        sequence = group = first
        block, texts, tokens = [], [], 0

        def tokenised() -> None:
            nonlocal tokens, texts
            for (doc_id, _), ids in zip(texts, ids_of([t or "" for _, t in texts])):
                block.append((doc_id, ids + end))
                tokens += len(ids) // 4 + 1
            texts = []

        def packed() -> Iterator[tuple]:
            nonlocal sequence, group, block, tokens
            pieces = [Piece(min(longest, len(ids) // 4 - start), doc, start)
                      for doc, (_, ids) in enumerate(block)
                      for start in range(0, len(ids) // 4, longest)]
            windows = pack(pieces, longest)
            lengths = [sum(p.length for p in w) for w in windows]
            groups = step_groups(lengths)
            for window, length, step in zip(windows, lengths, groups):
                offset = 0
                for size, doc, start in window:
                    doc_id, ids = block[doc]
                    yield (doc_id, start, ids[4 * start:4 * (start + size)], len(ids) // 4,
                           sequence, offset, length, group + step)
                    offset += size
                sequence += 1
            group += max(groups, default=0) + 1
            block, tokens = [], 0

        size = 0
        for row in found:
            texts.append(row)
            size += len(row[1] or "")
            if size > 1 << 22 or len(texts) == 4096:
                tokenised()
                size = 0
                if tokens >= BLOCK:
                    yield from packed()
        tokenised()
        yield from packed()

    return map_rows(
        docs, ["doc_id", "text"],
        "doc_id BIGINT, start BIGINT, ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, "
        "offset BIGINT, sequence_tokens BIGINT, step_group BIGINT", rows, 512)

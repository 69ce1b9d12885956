"""Alignment of the tokens that two tokenizers make of the same text.

Each tokenizer's tokens cover the bytes of a text without gaps. Two sparse
matrices say which token covers which byte; their product links every pair of
tokens, one of each tokenizer, that overlap. Where both tokenizers end a token at
the same byte, a group ends; matrices of tokens and groups give the tokens of
each group, and their product links the tokens that share one.

Texts are taken apart where neither tokenizer can make a token across the cut.
The same parts (mostly words) recur, so a block of documents is aligned part by
part, each distinct one once. How often a pair of ids is linked in the whole
corpus is summed by Spark and handed back to the blocks.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.bpe import PIECES, read_ranks
from clickguard.llm.common import Numbers, map_blocks, map_rows, stored
from clickguard.llm.tallies import expand, pack, squeeze, unpack

#: Text parts in a block of documents.
BLOCK = 1 << 18

_BLANK = r"[^\S\x1c-\x1f]"
_INK = r"[\S\x1c-\x1f]"
#: A part of a text ends before a space or line feed that follows a character which is not white space.
PARTS = re.compile(rf"{_BLANK}*(?:{_INK}+(?:[^\S\x1c-\x1f \n]{_BLANK}*)?)*")


class Sparse(NamedTuple):
    """A matrix by compressed rows: row ``i`` has ``values`` at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def sparse(rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> Sparse:
    """The matrix that has, at each place, the number of times it is named."""
    places, values = np.unique(rows * width + columns, return_counts=True)
    starts = np.searchsorted(places, np.arange(height + 1) * width)
    return Sparse(starts, places % width if width else places, values, width)


def transposed(matrix: Sparse) -> Sparse:
    order = np.argsort(matrix.columns, kind="stable")
    starts = np.searchsorted(matrix.columns[order], np.arange(matrix.width + 1))
    return Sparse(starts, matrix.rows()[order], matrix.values[order], len(matrix.starts) - 1)


def product(left: Sparse, right: Sparse) -> Sparse:
    """Each row of ``left`` as the sum of the rows of ``right`` that it names (Gustavson's method)."""
    sizes = np.diff(right.starts)[left.columns]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    taken = np.arange(total) + np.repeat(right.starts[left.columns] - ends + sizes, sizes)
    places = np.repeat(left.rows(), sizes) * right.width + right.columns[taken]
    values = np.repeat(left.values, sizes) * right.values[taken]
    order = np.argsort(places, kind="stable")
    places = places[order]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    height = len(left.starts) - 1
    return Sparse(np.searchsorted(places[first], np.arange(height + 1) * right.width),
                  places[first] % max(right.width, 1),
                  np.add.reduceat(values[order], first) if total else values, right.width)


def coverage(lengths: np.ndarray) -> Sparse:
    """Tokens by the bytes they cover, for tokens of these lengths laid end to end."""
    total = int(lengths.sum())
    return Sparse(np.concatenate([[0], np.cumsum(lengths)]), np.arange(total), np.ones(total, np.int64), total)


def overlaps(first: np.ndarray, second: np.ndarray) -> Sparse:
    """Bytes that each token of one tokenizer shares with each of the other, by the tokens' lengths."""
    return product(coverage(first), transposed(coverage(second)))


def memberships(first: np.ndarray, second: np.ndarray) -> tuple[Sparse, Sparse]:
    """Tokens of either tokenizer by group; a group ends where both end a token.

    ``product(a, transposed(b))`` of the two links all tokens that share a group.
    That can be far more links than there are tokens, so it is left to callers.
    """
    ends = np.cumsum(first), np.cumsum(second)
    groups = np.intersect1d(*ends, assume_unique=True)
    return tuple(sparse(np.arange(len(e)), np.searchsorted(groups, e), len(e), len(groups)) for e in ends)


class Tokenizers:
    """A byte-level and a piece tokenizer, with the bytes of each of their tokens."""

    #: Parts that are encoded in one go.
    TOGETHER = 256

    def __init__(self, ranks: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.byte = Encoding("byte-level", pat_str=PIECES, mergeable_ranks=known, special_tokens={})
        self.piece = SentencePieceProcessor(model_proto=model)
        pieces = [self.piece.id_to_piece(i) for i in range(self.piece.vocab_size())]
        if any("\n" in p or re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the piece tokenizer has tokens that reach across words")
        self.tokens = [b""] * (max(known.values()) + 1), [
            bytes([int(p[3:5], 16)]) if self.piece.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]
        for token, rank in known.items():
            self.tokens[0][rank] = token
        self.lengths = tuple(np.array(list(map(len, tokens))) for tokens in self.tokens)
        self.names = list(map(str, range(max(map(len, self.tokens)))))
        self.space = self.piece.piece_to_id("▁")

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids by either tokenizer of a text that begins with a space or a line feed.

        None if the tokens of one do not give back the text.
        """
        first = self.byte.encode_ordinary(text)
        # The piece tokenizer puts a space before each text: it is the text's own, or goes again.
        second = self.piece.encode(text[1:]) if text[0] == " " else self.piece.encode(text)[1:]
        second = [self.space] if text == " " else second
        same = text.encode()
        exact = all(b"".join(map(tokens.__getitem__, ids)) == same
                    for tokens, ids in zip(self.tokens, (first, second)))
        return (first, second) if exact else None

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        """Ids of all parts by either tokenizer, and which parts have any: those that their tokens give back."""
        first, second, exact = [], [], [True] * len(parts)
        at = 0
        while at < len(parts):
            # Text that ends in white space could join with the text after it.
            end = next((k + 1 for k in range(at, min(at + self.TOGETHER, len(parts))) if parts[k][-1].isspace()),
                       min(at + self.TOGETHER, len(parts)))
            found = [self.encode("".join(parts[at:end]))]
            if found == [None]:
                found = [self.encode(p) for p in parts[at:end]]
                exact[at:end] = [ids is not None for ids in found]
            for ids in found:
                if ids:
                    first += ids[0]
                    second += ids[1]
            at = end
        return np.array(first, np.int64), np.array(second, np.int64), exact


@lru_cache(maxsize=1)
def tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    """Tokenizers that a worker keeps from one task to the next."""
    return Tokenizers(ranks, model)


_BLOCK = ("block BIGINT, doc_ids ARRAY<BIGINT>, sizes ARRAY<INT>, parts BINARY, groups BINARY, "
          "counts BINARY, link_counts BINARY, links BINARY, pairs ARRAY<BIGINT>, uses ARRAY<BIGINT>")


def _aligned(own: Tokenizers, texts: list[tuple]) -> tuple:
    """One block: its distinct parts aligned, its documents as numbers of parts, its linked pairs of ids."""
    number = Numbers()
    found = [[number[p] for p in PARTS.findall(" " + text) if p] if text else [] for _, text in texts]
    known = list(number)
    a, b, exact = own.encode_parts(known)
    # A document with a part that does not come back from its tokens has no tokens at all.
    if not all(exact):
        found = [doc if all(exact[p] for p in doc) else [] for doc in found]
    lengths = own.lengths[0][a], own.lengths[1][b]
    linked = overlaps(*lengths)
    in_a, in_b = memberships(*lengths)

    # The tokens, links and groups of each part lie together, in the order of the parts.
    part_ends = np.cumsum([len(p.encode()) if good else 0 for p, good in zip(known, exact)], dtype=np.int64)
    a_ends, b_ends = (np.searchsorted(np.cumsum(x), part_ends, "right") for x in lengths)
    link_ends = linked.starts[a_ends]
    a_at, b_at = transposed(in_a).starts, transposed(in_b).starts
    group_ends = np.searchsorted(a_at, a_ends).tolist()
    a_names, b_names = ([own.names[i] for i in ids.tolist()] for ids in (a, b))
    a_at, b_at = a_at.tolist(), b_at.tolist()
    texts_of = [",".join(a_names[i:j]) + "|" + ",".join(b_names[k:m])
                for i, j, k, m in zip(a_at, a_at[1:], b_at, b_at[1:])]
    groups = [";".join(texts_of[at:end]) for at, end in zip([0, *group_ends], group_ends)]

    parts = np.fromiter(chain.from_iterable(found), np.int64)
    pairs, links = np.unique(a[linked.rows()] << 32 | b[linked.columns], return_inverse=True)
    per_part = np.diff(link_ends, prepend=0)
    times = np.repeat(np.bincount(parts, minlength=len(known)), per_part)
    counts = np.stack([np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)], 1)
    return ([i for i, _ in texts], [len(doc) for doc in found], pack(parts), squeeze("\n".join(groups).encode()),
            pack(counts.ravel()), pack(per_part), pack(links), pairs,
            np.bincount(links, times, len(pairs)).astype(np.int64))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of these sizes."""
    ends = np.cumsum(sizes)
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0) if len(ends) else ends


def align(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in each document, one row for each row of ``docs``.

    ``doc_id``; ``n_a`` and ``n_b`` (tokens of the byte-level and of the piece
    tokenizer); ``n_groups``; ``groups`` (``a1,a2|b1;a3|b2,b3``: the ids in each
    group); ``n_links`` (pairs of overlapping tokens); ``n_best`` (links whose pair
    of ids is linked as often in the corpus as any with that piece id); and
    ``count_sum`` (how often the links' pairs are linked in the corpus, summed).

    Both tokenizers see the text after a space. Null and empty texts, and texts
    that either tokenizer cannot give back byte for byte, have no tokens. Repeated
    rows count each. The paths name a rank file and a piece model on the driver
    (by default those under ``TOKENIZER_DIR``); their contents, a fixed size, go to
    the executors.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = docs.sparkSession.sparkContext.broadcast(
        (read_ranks(byte_path or os.path.join(folder, "byte_bpe_50k.tiktoken")),
         read_ranks(piece_path or os.path.join(folder, "piece_bpe_32k.model"))))

    def blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        own = tokenizers(*files.value)
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        for row in rows:
            held.append(row)
            size += 1 + len(row[1] or "") // 6
            if size >= BLOCK:
                yield block, *_aligned(own, held)
                block, held, size = block + 1, [], 0
        if held:
            yield block, *_aligned(own, held)

    aligned = stored(map_rows(docs, ["doc_id", "text"], _BLOCK, blocks, 1), "aligned-blocks")
    uses = aligned.select("block", F.explode(F.arrays_zip("pairs", "uses")).alias("use")).select(
        "block", F.col("use.pairs").alias("pair"), F.col("use.uses").alias("uses"))
    counts = stored(uses.groupBy("pair").agg(F.sum("uses").alias("linked")), "linked-pairs")
    piece = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("piece")
    most = counts.groupBy(piece).agg(F.max("linked").alias("most"))
    marked = counts.withColumn("piece", piece).join(most, "piece").select(
        "pair", "linked", (F.col("linked") == F.col("most")).alias("best"))
    # At most one row for each pair of ids in a block, so a block's list is as bounded as the block.
    answers = uses.join(marked, "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("pair", "linked", "best"))).alias("found")).select(
        "block", F.col("found.linked").alias("linked"), F.col("found.best").cast("array<int>").alias("best"))

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for doc_ids, sizes, parts, groups, *packed, linked, best in found:
            groups = expand(groups).decode().split("\n")
            parts, counts, per_part, links = (unpack(x) for x in (parts, *packed))
            linked, best = (np.zeros(0, np.int64) if x is None else x for x in (linked, best))
            by_part = [counts[::2], counts[1::2], np.array([g.count("|") for g in groups], np.int64),
                       per_part, _sums(best[links], per_part), _sums(linked[links], per_part)]
            by_doc = [_sums(values[parts], sizes).tolist() for values in by_part]
            at = 0
            for doc_id, size, *numbers in zip(doc_ids, sizes.tolist(), *by_doc):
                yield doc_id, *numbers, ";".join([groups[p] for p in parts[at:at + size].tolist()])
                at += size

    return map_blocks(
        aligned.join(answers, "block", "left"),
        ["doc_ids", "sizes", "parts", "groups", "counts", "link_counts", "links", "linked", "best"],
        "doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, n_best BIGINT, "
        "count_sum BIGINT, groups STRING", rows)

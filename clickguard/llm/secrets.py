"""Secrets in texts: fixed patterns, and passwords judged by the cost of guessing them.

Three patterns find assigned credentials, cloud access keys and long
hexadecimal strings. Values that follow a credential word in any other way are
split into the cheapest sequence of known words, dates, repeats, keyboard walks
and brute-force spans; a value that would take many guesses is a secret too.
The known words are those that people build passwords from and the entries of a
tokenizer's vocabulary, so "password is required" holds no secret. Both are fixed:
what counts as a secret does not depend on the other documents.
"""

from __future__ import annotations

import base64
import math
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.bpe import read_ranks
from clickguard.llm.common import map_rows, with_text

#: The patterns, by kind in the order of equal starts, with the group that is measured and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

#: A credential word, a joining word or sign, and the value.
CONTEXT = re.compile(
    r"""\b(?:pass(?:word|wd|code|phrase)?|pwd|pin|login|credentials?|secret|token|(?:api|access|auth|private)[ _-]?key|"""
    r"""passwort|kennwort|contraseña|clave|mot\x20de\x20passe)["']?\x20*(?:\x20(?:is|ist|es|est)\x20|[:=]|=>)\x20*["'`]?"""
    r"""([^\s"'`,;<>|]{6,})""", re.IGNORECASE)
#: An assigned value as a whole: up to its closing quote, or else to a sign that ends values.
VALUE = re.compile(r"""(?<=")[^\s"]+(?=")|(?<=')[^\s']+(?=')|[^\s"'`,;<>|]+""")
#: The first letters of those words, to pass over texts without any.
HINTS = ("pass", "pwd", "pin", "login", "credential", "secret", "token", "key", "kennwort",
         "contraseña", "clave")
#: A value is a secret from this many guesses, as a power of ten.
MIN_GUESSES = 9.0

# Words that people build passwords from, the most common first.
COMMON_WORDS = (
    "password", "qwerty", "admin", "welcome", "login", "letmein", "monkey", "dragon", "master",
    "hello", "freedom", "whatever", "shadow", "sunshine", "princess", "football", "baseball",
    "superman", "batman", "trustno", "secret", "summer", "winter", "spring", "autumn", "love",
    "iloveyou", "lovely", "angel", "jesus", "michael", "jordan", "jennifer", "daniel", "thomas",
    "charlie", "robert", "andrew", "ashley", "jessica", "pass", "test", "guest", "user", "root",
    "default", "changeme", "example", "temp", "demo", "access", "system", "server", "computer",
    "internet", "google", "office", "company", "flower", "cookie", "cheese", "coffee", "orange",
    "banana", "purple", "yellow", "silver", "golden", "diamond", "soccer", "hockey", "killer",
    "hunter", "ranger", "mustang", "ferrari", "starwars", "pokemon", "matrix", "ninja", "magic",
    "lucky", "happy", "black", "white", "green", "blue", "red", "the", "and", "for", "you", "my",
    # What texts say about credentials.
    "required", "invalid", "incorrect", "expired", "missing", "wrong", "correct", "valid", "needed", "optional",
    "empty", "stored", "encrypted", "protected", "disabled", "enabled", "unknown", "changed", "hidden", "unique",
    "necessary", "mandatory", "rejected", "accepted", "generated", "provided", "supported", "available",
    # Names that code assigns from, as in "token = getToken()".
    "token", "get", "set", "read", "load", "fetch", "value", "key", "name", "config", "env", "self", "this", "none", "null",
)
#: Letters in a word of the vocabulary, at least; shorter ones are as cheap by brute force.
SHORTEST = 4
#: A word is also known if it is made of at most so many vocabulary entries with so many letters each on average.
#: Words of natural languages are; random letters need an entry for every two or so.
PARTS, PART_LETTERS = 4, 3
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")

_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?\d\d(?:[-/.]?\d\d)?)?|\d\d?[-/.]\d\d?[-/.](?:19|20)?\d\d")
_LEET = str.maketrans("01345$@7!", "oleassati")
_NEXT = {(a, b) for row in KEY_ROWS for a, b in zip(row, row[1:])}
_NEXT |= {(b, a) for a, b in _NEXT}


_PROSE = re.compile(r"([^\W\d_]+)(?:[-/'’]([^\W\d_]+))?[^\w\s]*")


def _without_accents(word: str) -> str:
    return word if word.isascii() else "".join(c for c in unicodedata.normalize("NFKD", word) if c.isalpha())


class Words:
    """Known words with the guesses each takes, as a power of ten: common passwords, then a ``vocabulary`` in its order.

    Entries of the vocabulary that begin with a space are words, the others parts of words.
    """

    def __init__(self, vocabulary: Iterable[str] = ()):
        entries = [entry.lower() for entry in vocabulary if entry.removeprefix(" ").isalpha()]
        words = dict.fromkeys(entry[1:] for entry in entries if entry[0] == " " and len(entry) > SHORTEST)
        self.ranks = {word: math.log10(n + 2) for n, word in enumerate(words)}
        for n, word in enumerate(COMMON_WORDS):
            self.ranks[word] = min(math.log10(n + 2), self.ranks.get(word, math.inf))
        self.longest = max(map(len, self.ranks))
        self.parts = {_without_accents(entry.removeprefix(" ")) for entry in entries}
        self.longest_part = max(map(len, self.parts), default=0)

    def knows(self, word: str) -> bool:
        """Whether ``word`` is short, known, or made of few parts, whatever its accents."""
        if len(word) < SHORTEST or word in self.ranks:
            return True
        word = _without_accents(word)
        most = min(PARTS, len(word) // PART_LETTERS)
        ends = {0}
        for _ in range(most):
            ends = {end for start in ends for end in range(start + 1, min(start + self.longest_part, len(word)) + 1)
                    if word[start:end] in self.parts}
            if len(word) in ends:
                return True
        return False

    def is_prose(self, value: str) -> bool:
        """Whether ``value`` is a known word, or two in one like "case-sensitive", with any punctuation after it."""
        match = _PROSE.fullmatch(value.lower())
        return match is not None and all(word is None or self.knows(word) for word in match.groups())


COMMON = Words()


@lru_cache(maxsize=2)
def vocabulary_words(ranks: bytes) -> Words:
    """The known words with those of a rank file's content; a worker keeps them from one task to the next."""
    entries = (base64.b64decode(line.split()[0]) for line in ranks.splitlines())
    return Words(entry.decode("utf-8", "ignore") for entry in entries)


def _sent(docs: DataFrame, ranks_path: str | None) -> Broadcast:
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return docs.sparkSession.sparkContext.broadcast(read_ranks(path))


def _alphabet(char: str) -> float:
    """Guesses for one character tried by brute force, as a power of ten."""
    size = 10 if char.isdigit() else 26 if char.isascii() and char.isalpha() else 33 if char.isascii() else 100
    return math.log10(size)


def guess_cost(value: str, words: Words = COMMON) -> float:
    """The guesses that the cheapest segmentation of ``value`` takes, as a power of ten.

    ``best[i]`` is the cost of the first ``i`` characters. Each step adds a word
    (its rank, and a factor for capitals and for digits in place of letters), a
    date, a run of one character, a run of neighbouring keys, or one character
    of brute force. Every further segment that is not brute force costs a
    factor of its own, for the order of segments. Time grows with the length only.
    """
    n = len(value)
    low = value.lower()
    plain = low.translate(_LEET)
    if len(low) != n:  # a letter whose lower case has two characters
        low = plain = value
    repeats, walks = [1] * (n + 1), [1] * (n + 1)
    for i in range(n - 2, -1, -1):
        repeats[i] = repeats[i + 1] + 1 if value[i] == value[i + 1] else 1
        walks[i] = walks[i + 1] + 1 if (low[i], low[i + 1]) in _NEXT else 1
    best = [0.0] + [math.inf] * n
    join = math.log10(3)

    for i in range(n):
        at = best[i]

        def reach(end: int, cost: float) -> None:
            if at + cost < best[end]:
                best[end] = at + cost

        reach(i + 1, _alphabet(value[i]))
        if repeats[i] >= 3:
            reach(i + repeats[i], _alphabet(value[i]) + math.log10(repeats[i]) + join)
        if walks[i] >= 3:
            reach(i + walks[i], math.log10(len(KEY_ROWS) * 10 * walks[i]) + join)
        if value[i].isdigit() and (date := _DATE.match(value, i, i + 10)):
            reach(date.end(), math.log10(365 * 100 if date.end() - i > 4 else 120) + join)
        for end in range(i + 2, min(i + words.longest, n) + 1):
            word = low[i:end]
            rank = words.ranks.get(word)
            if rank is None and (rank := words.ranks.get(plain[i:end])) is not None:
                rank += math.log10(4)
            if rank is not None:
                reach(end, rank + join + (math.log10(2) if value[i:end] != word else 0.0))
    return best[n]


def judged(value: str, words: Words) -> float | None:
    """The guesses that ``value`` takes, as a power of ten; None if it is prose or too cheap for a secret."""
    if words.is_prose(value):
        return None
    cost = guess_cost(value, words)
    return cost if cost >= MIN_GUESSES else None


def find_secrets(text: str | None, words: Words = COMMON) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, guesses)`` of every secret, by start and then kind.

    Spans are in code points, the end exclusive. Those of the patterns always
    count, and their ``guesses`` only inform. A ``guess`` span is a value after a
    credential word that no other span covers, takes at least ``10 ** MIN_GUESSES``
    guesses and is not prose. It may begin with a value that a pattern found only in part.
    """
    if not text:
        return []
    found, longer = [], []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "access" and "AKIA" not in text:
            continue
        for match in pattern.finditer(text):
            value = match[group]
            if len(value) >= least:
                found.append((kind, match.start(), match.end(), guess_cost(value, words)))
                if kind == "assign" and (not longer or longer[-1][2] < match.end()):
                    start, end = VALUE.match(text, match.start(group)).span()
                    if end > match.end() and (cost := judged(text[start:end], words)):
                        longer.append(("guess", start, end, cost))
    found += longer
    low = text.lower()
    if any(hint in low for hint in HINTS):
        for match in CONTEXT.finditer(text):
            start, end = match.span(1)
            if (not any(s <= start and end <= e for _, s, e, _ in found)
                    and (cost := judged(match[1], words))):
                found.append(("guess", start, end, cost))
    order = [*PATTERNS, "guess"]
    return sorted(found, key=lambda f: (f[1], order.index(f[0])))


def scan(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id`` and the arrays ``kinds``, ``starts``, ``ends`` and ``guesses`` of each document's secrets.

    ``ranks_path`` is a tokenizer's rank file on the driver, by default one for many
    languages under ``TOKENIZER_DIR``; its content, a fixed size, goes to the executors.
    """
    ranks = _sent(docs, ranks_path)

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        words = vocabulary_words(ranks.value)
        for doc_id, text in texts:
            found = find_secrets(text, words)
            yield (doc_id, *([f[k] for f in found] for k in range(4)))

    return map_rows(docs, ["doc_id", "text"], "doc_id BIGINT, kinds ARRAY<STRING>, "
                    "starts ARRAY<BIGINT>, ends ARRAY<BIGINT>, guesses ARRAY<DOUBLE>", rows)


def redacted(text: str | None, words: Words = COMMON) -> str | None:
    """The text with each secret replaced by ``[kind]``; overlapping ones by one mark.

    An assigned value goes up to its end, also where its pattern matches only its beginning.
    """
    out, at = [], 0
    assign, value, _ = PATTERNS["assign"]
    for kind, start, end, _ in find_secrets(text, words):
        if kind == "assign" and end > at:
            end = max(end, VALUE.match(text, assign.match(text, start).start(value)).end())
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with marks in place of the secrets in their texts; ``ranks_path`` is as for :func:`scan`."""
    ranks = _sent(docs, ranks_path)
    marked = F.udf(lambda text: redacted(text, vocabulary_words(ranks.value)), "string", useArrow=True)
    return with_text(docs, marked("text"))

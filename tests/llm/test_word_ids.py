"""Ids looked up word by word against the tokenizer's own encoding of whole texts."""

import json
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickguard.llm.packing import WordIds, piece_pattern

ODD = [
    "", " ", "\n\n", "Plain words, repeated words.", "It's THEY'LL don't 'sup ''s", "a1b22c333 x²y½ ½",
    "ÀÉÎ ß ẞ İstanbul ŉ ǅ Ⱥ Ⱦ", "été ́ a b \u0085 c d", "tab\tbed\x0b\x0c\r\nend",
    "ΟΔΟΣ ΣΑΣ Σ", "Привет, мир! 你好世界 สวัสดี 🙂🙂", "<|endoftext|> <|startoftext|>x", "x\x00y \x1f \x1cz", "a" * 3000,
    "___ --- $$$a$$$ ¿qué?", "no space at end \n",
]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_those_of_whole_texts(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in ODD]
    assert piece_pattern(definition) is not None
    ids_of = WordIds(definition)
    for _ in range(2):  # new words, then known ones
        assert [np.frombuffer(ids, "<u4").tolist() for ids in ids_of(ODD)] == expected
    assert [np.frombuffer(ids_of([text])[0], "<u4").tolist() for text in ODD] == expected


def test_other_definitions_are_left_to_the_tokenizer(definition):
    parts = json.loads(definition)
    for change in ({"normalizer": None}, {"pre_tokenizer": None}, {"normalizer": {"type": "NFC"}}):
        assert piece_pattern(json.dumps(parts | change)) is None
    ids_of = WordIds(definition)
    ids_of.pattern = None
    assert ids_of(ODD) == WordIds(definition)(ODD)

"""Packed sequences hold every token once, with the ids that the tokenizer's own library gives."""

import json
import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motorstar.llm import packing

SCHEMA = "doc_id long, text string, start string"


def whole(texts):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    return [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_those_of_the_tokenizers_library():
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        encode = packing.encoder(f.read())
    alphabet = st.sampled_from(list("ab'st1é\n\t ,.<|>\x1c\x85　 ") + ["  ", "'ll", "<|endoftext|>", "漢字", "🙂"])

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(alphabet, max_size=14).map("".join), max_size=4))
    def same(texts):
        assert [np.frombuffer(encode(x), np.uint32).tolist() for x in texts] == whole(texts)

    same()
    long = [" " * 300_000, "a" * 300_000, "\n" * 200_000 + "b", "word " * 100_000]
    assert [np.frombuffer(encode(x), np.uint32).tolist() for x in long] == whole(long)


def test_other_kinds_of_tokenizers_are_used_as_they_are():
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        definition = json.load(f)
    definition["normalizer"] = {"type": "Lowercase"}
    text, lowered = "Some WORDS", whole(["some words"])[0]
    assert np.frombuffer(packing.encoder(json.dumps(definition))(text), np.uint32).tolist() == lowered


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "word " * 5000] + ["some words, " * rng.randrange(400) for _ in range(150)]
    rows = [(i, t, "old") for i, t in enumerate(texts)]
    out = packing.packed(spark.createDataFrame(rows, SCHEMA).repartition(3), os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    pieces = out.collect()
    ids = whole([t or "" for t in texts])
    for i, expected in enumerate(ids):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == np.array([*expected, 0], "<u4").tobytes()
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(expected) + 1}
    padding = 0
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        n = sum(p.length for p in own)
        assert 0 < n <= 1024
        padding += 1024 - n if n.bit_count() > 1 else 0
    assert padding < 0.01 * sum(map(len, ids))


def test_missing_ids_and_empty_tables(spark):
    path = packing.default_tokenizer()
    assert [tuple(r)[:3] for r in packing.packed(spark.createDataFrame([(None, None, "")], SCHEMA), path).collect()] == [(None, 0, 1)]
    assert packing.packed(spark.createDataFrame([], SCHEMA), path).count() == 0

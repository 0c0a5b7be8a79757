"""Packing under several limits: every token once, every limit kept, no padding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acctlake.llm.instruction_packing import Limits, WordTokenizer, VOCABULARY, pack, pack_examples


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def library_ids(tokenizer, text):
    return tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.sampled_from("aBcÀéß'sTrellVEdm09!?.,-<|> \n\t\x1c\x85́İŰΣς日本😀"), st.characters(codec="utf-8"))))
def test_ids_are_those_of_the_library(tokenizer, text):
    for case in (text, text + "<|endoftext|>" + text):
        assert np.frombuffer(tokenizer.ids(case), "<u4").tolist() == library_ids(tokenizer, case)


def test_very_long_texts(tokenizer):
    assert tokenizer.ids(" " * 3_000_000) == b""
    text = "some words, 42 of them. " * 100_000
    assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == library_ids(tokenizer, text[:24]) * 100_000


@settings(max_examples=200, deadline=None)
@given(
    examples=st.lists(st.tuples(st.integers(0, 90), st.integers(0, 60)), max_size=60),
    limits=st.builds(Limits, st.sampled_from([32, 48, 64]), st.integers(1, 8), st.integers(1, 64)),
)
def test_every_token_once_and_every_limit_kept(examples, limits):
    lengths, prompts = [n for n, _ in examples], [min(n, p) for n, p in examples]
    held = [np.zeros(n, int) for n in lengths]
    for sequence in pack(lengths, prompts, limits):
        filled = sum(b - a for _, a, b in sequence)
        assert filled == limits.tokens or (filled < limits.tokens and filled & (filled - 1) == 0)
        assert len(sequence) <= limits.segments
        assert sum(max(0, b - max(a, prompts[i])) for i, a, b in sequence) <= limits.loss_tokens
        for i, a, b in sequence:
            held[i][a:b] += 1
    assert all((x == 1).all() for x in held)


def test_short_examples_are_spread_over_long_ones():
    lengths = [1] * 3000 + [400] * 60
    sequences = list(pack(lengths, [0] * len(lengths), Limits(2048, 256, 2048)))
    # By themselves, the short ones would fill 12 sequences to an eighth only.
    assert sum(sum(b - a for _, a, b in sequence) == 2048 for sequence in sequences) == 27_000 // 2048


def test_pieces_of_documents(spark, odd_docs, no_docs, tokenizer):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    found = pack_examples(odd_docs, vocabulary).toPandas()
    texts = {row.doc_id: row.text or "" for row in odd_docs.collect()}
    sequences = found.groupby("sequence_id").length.sum()
    assert ((sequences == 2048) | (sequences & (sequences - 1) == 0)).all()
    for doc_id, pieces in found.groupby("doc_id"):
        ids = np.array([*library_ids(tokenizer, texts[int(doc_id)]), 1], "<u4")
        repeats = 2 if doc_id == 4 else 1
        assert pieces.length.sum() == repeats * len(ids) and (pieces.doc_tokens == len(ids)).all()
        for start, length, checksum in zip(pieces.start, pieces.length, pieces.ids_crc32):
            assert zlib.crc32(ids[start:start + length].tobytes()) == checksum
    assert found.doc_id.isna().any()
    assert pack_examples(no_docs, vocabulary).count() == 0


def test_prompts_bear_no_loss(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    rows = [(i, "what is the capital of this country", "it is a city by the sea") for i in range(50)]
    examples = spark.createDataFrame([*rows, (50, None, None)], "doc_id long, question string, text string").coalesce(1)
    found = pack_examples(examples, vocabulary, Limits(64, 8, 20), prompt="question").toPandas()
    assert found.loss_tokens.sum() == 50 * 8 + 1
    assert found.groupby("sequence_id").loss_tokens.sum().max() <= 20

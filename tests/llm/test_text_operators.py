"""Text operators against brute force, exact round trips and held-out rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from acctlake.llm import (
    compression_quality,
    decontamination,
    language_mixture,
    packing,
    personal_data,
    rule_anomalies,
    simhash_duplicates,
)
from acctlake.llm.common import read_table
from acctlake.operators.components import connected_components


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return {row.doc_id: row for row in read_table(spark, sf001, "documents").collect()}


def groups_of(nodes, links):
    """The smallest node reachable from each node, by plain search."""
    around = defaultdict(set)
    for a, b in links:
        around[a].add(b)
        around[b].add(a)
    low = {}
    for node in sorted(nodes):
        todo = [node]
        while todo:
            at = todo.pop()
            if at not in low:
                low[at] = node
                todo += around[at]
    return low


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (2, 3)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    nodes = {node for link in links if link[0] != link[1] for node in link}
    assert found == groups_of(nodes, links)
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_near_duplicates_match_all_pairs(spark, sf001, docs):
    def slow_print(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
        return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))

    prints = {doc_id: slow_print(row.text) for doc_id, row in docs.items()}
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= 3)
    low = groups_of(ids, ((ids[a], ids[b]) for a, b in near))
    found = simhash_duplicates.near_duplicates(spark, sf001).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in found} == {i: (f"{prints[i]:016x}", low[i]) for i in ids}


def test_every_group_keeps_one_text(spark):
    words = "the quick brown fox jumps over a lazy dog while seven wizards study maps of distant shores".split()
    a, b, c = (" ".join(words[i:] + words[:i]) for i in (0, 5, 11))
    rows = [(3, a), (5, a), (5, b), (9, b), (9, c), (9, c), (None, a), (None, None)]
    kept = simhash_duplicates.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a), (5, b), (9, c), (None, a), (None, None)], key=str)


def test_tree_search_finds_every_close_fingerprint():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 20).astype(np.uint64)
    flips = [sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 6))) for _ in range(600)]
    values = np.unique(np.array([int(centres[i % 20]) ^ flip for i, flip in enumerate(flips)], np.uint64))
    found = {pair for a, b in simhash_duplicates.BKTree(values).within(values, 3) for pair in zip(a.tolist(), b.tolist())}
    assert found == set(map(tuple, np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= 3).tolist()))


def test_links_found_in_any_order_connect(monkeypatch):
    batches = [[(9, 7)], [(7, 5), (5, 3)], [(9, 1)]]
    pairs = lambda *_: (tuple(np.array(batch).T) for batch in batches)
    monkeypatch.setattr(simhash_duplicates.BKTree, "within", pairs)
    src, dst = simhash_duplicates.shard_links(np.arange(10, dtype=np.uint64), 3)
    assert dict(zip(src.tolist(), dst.tolist())) == {3: 1, 5: 1, 7: 1, 9: 1}


def test_packing_round_trip(spark, sf001, docs):
    tokenizer = packing.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    rows = packing.packed_documents(spark, sf001).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
    assert set(by_doc) == set(docs)
    for doc_id, pieces in by_doc.items():
        ids = np.array([*tokenizer.exact.encode(docs[doc_id].text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for i, row in enumerate(sorted(pieces, key=lambda row: row.piece)):
            assert (row.piece, row.start, row.ids_crc32) == (i, at, zlib.crc32(ids[at:at + row.length].tobytes()))
            at += row.length
        assert at == len(ids) and len(pieces) == -(-len(ids) // 2048)
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(row.length for row in rows)
    assert len(by_sequence) <= 1.01 * total / 2048 + 1


def test_packed_sequences_hold_the_tokens_of_every_text(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = {1: "one short text", 2: None, 3: "a longer text of many words " * 900, 4: "one short text"}
    rows = packing.pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), vocabulary).collect()
    sequences = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        sequences[row.sequence_id] += row.ids
    for doc_id, text in texts.items():
        pieces = sorted((row for row in rows if row.doc_id == doc_id), key=lambda row: row.piece)
        held = b"".join(sequences[row.sequence_id][4 * row.offset:4 * (row.offset + row.length)] for row in pieces)
        assert np.frombuffer(held, "<u4").tolist() == [*packing.load_tokenizer(vocabulary).ids(text or ""), 0]


def test_special_tokens_are_read_as_the_vocabulary_does():
    tokenizer = packing.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    for text in ("a  b   c\n\n d \t x", "it's I'LL", "<|endoftext|> after", "", "  　x  ", "😀 naïve １２ ³½"):
        assert tokenizer.ids(text).tolist() == tokenizer.exact.encode(text, add_special_tokens=False).ids


def test_benchmark_passages_are_found_and_others_left(spark, sf001, docs):
    items = [row.text for row in read_table(spark, sf001, "benchmark").collect() if row.text]
    found = {row.doc_id for row in decontamination.benchmark_passages(spark, sf001).collect()}
    known = {s for item in items for s in decontamination.shingles(decontamination.plain_words(item))}
    for doc_id, row in docs.items():
        if any(item in (row.text or "") for item in items):
            assert doc_id in found
        elif not known & set(decontamination.shingles(decontamination.plain_words(row.text))):
            assert doc_id not in found


def test_changed_passages_are_judged_by_their_shingles():
    item = " ".join(f"word{i}" for i in range(60))
    index = decontamination.ItemIndex([(1, item)])
    words = item.split()
    changed = words[:30] + ["other"] + words[31:]  # 5 of 56 shingles differ
    assert [hit[:3] for hit in index.matches("Before it. " + " ".join(changed).upper() + " after!")] == [(1, 2, 60)]
    broken = [word if i % 6 else "other" for i, word in enumerate(words)]
    assert index.matches(" ".join(broken)) == []


def test_documents_a_little_shorter_than_an_item_are_compared():
    words = [f"word{i}" for i in range(50)]
    index = decontamination.ItemIndex([(1, " ".join(words)), (2, "one two three")])
    assert [hit[:4] for hit in index.matches(" ".join(words[:-1]))] == [(1, 0, 49, 45 / 46)]
    assert [hit[:3] for hit in index.matches(" ".join(words[4:-4]))] == [(1, 0, 42)]  # 38 of 46 shingles
    assert index.matches(" ".join(words[5:-5])) == []  # 36 of 46
    assert index.matches("one two") == index.matches("") == []


def plain_spans(text):
    """The exact patterns applied one by one."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda s: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(s[::-1])) % 10 == 0
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(part) <= 255 for part in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    )
    return [(kind, *m.span()) for kind, pattern, ok in rules for m in re.finditer(pattern, text) if ok(m[0])]


def test_exact_personal_data_matches_the_patterns(docs):
    rng = random.Random(1)
    texts = [row.text or "" for row in docs.values()]
    texts += ["".join(rng.choice("ab@@..--1223  ++()0%9") for _ in range(rng.randrange(1, 60))) for _ in range(5000)]
    assert all(personal_data.exact_spans(text) == plain_spans(text) for text in texts)
    assert personal_data.exact_spans("9" * 200_000 + "a" * 200_000) == []


def test_looser_personal_data_is_voted_on(spark):
    # Invented contact details.
    texts = ["Call me at 213-555-0199 today", "write to joe at example dot com", "order 4111 1111 1111 1112, version 1.2.3.400"]
    sure = [f"reach a{i}@example.com or +1 (213) 555-0{i:03d} now" for i in range(50)]
    weights = personal_data.fit_detector(spark.createDataFrame([(t,) for t in texts + sure], "text string"))
    assert [personal_data.masked(text, weights) for text in texts] == ["Call me at [phone] today", "write to [email]", texts[2]]


def test_counted_rules_match_plain_counts(docs):
    for row in list(docs.values())[:300]:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        seen, copies = set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                copies += line in seen
                seen.add(line)
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)]
        assert rule_anomalies.rule_statistics(row.text)[0] == expected


def auc(scores, truth):
    ranks = np.argsort(np.argsort(scores))
    return (ranks[truth].mean() - (truth.sum() - 1) / 2) / (~truth).sum()


def test_quality_rules_part_good_from_bad(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    found = rule_anomalies.document_rules(spark, sf001).join(labels, "doc_id").toPandas()
    assert found.kept[found.quality == 1].mean() > 0.9
    assert found.kept[found.quality == 0].mean() < 0.1


def test_held_out_quality_and_language(spark, sf001, docs):
    labels = read_table(spark, sf001, "labels")
    found = compression_quality.document_quality(spark, sf001).filter("held_out").join(labels, "doc_id").toPandas()
    assert auc(found.score.to_numpy(), found.quality.to_numpy() == 1) > 0.9
    rows = language_mixture.document_languages(spark, sf001).filter("held_out").collect()
    assert np.mean([row.lang_pred == docs[row.doc_id].lang for row in rows]) > 0.97


def test_mixed_text_names_both_languages(docs):
    train = [row for row in docs.values() if row.text and row.lang]
    names = sorted({row.lang for row in train})
    counts = np.full((language_mixture.BUCKETS, len(names)), 0.01)
    for row in train:
        np.add.at(counts[:, names.index(row.lang)], language_mixture.trigrams(row.text), 1)
    models = language_mixture.LanguageModels(names, np.log(counts / counts.sum(axis=0)))
    one, two = (next(row.text for row in train if row.lang == lang and len(row.text) > 1500) for lang in names[:2])
    shares = dict(models.shares(one[:1500] + " " + two[:750]))
    assert set(shares) == set(names[:2]) and shares[names[0]] > shares[names[1]] > 0.2
    assert models.shares(None) == models.shares("12 34 !") == []

"""Benchmark decontamination: find documents that hold passages of test items.

For every length that an item has, windows of so many words slide over each
document; a document that is shorter, but long enough to be similar, is one
window. A window's SimHash over its words is looked up in tables that list,
per block of bits, every value close enough to some item's block: of two
fingerprints within the radius, at least one block differs in no more than its
share of the bits, so none within the radius is missed. Windows found are then
compared exactly, by weighted Jaccard similarity of their word shingles.

Windows with too few word pairs of any item are not fingerprinted: every shared
shingle starts with such a pair, so they can't reach the similarity, and leaving
them out changes no result.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.llm.common import Columns, map_columns, read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 16
BLOCKS = 4
# Items searched for in one pass over the documents.
PASS_ITEMS = 20_000
# Windows are fingerprinted in stretches of so many words, and compared with items in so many pairs at once.
STRETCH_WORDS = 1 << 16
PAIRS_AT_ONCE = 1 << 21

MATCH = "doc_id long, item_id long, first_word long, n_words long, similarity double, bits int"
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation; none for a null text."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def shingles(words: list[bytes]) -> Counter:
    """How often a word sequence holds each of its shingles; a shorter one is a single shingle."""
    width = min(SHINGLE_WORDS, len(words))
    return Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1)) if words else Counter()


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared over joint shingle counts."""
    shared = (a & b).total()
    joint = a.total() + b.total() - shared
    return shared / joint if joint else 0.0


def word_bits(words: list[bytes]) -> np.ndarray:
    """The 64 hash bits of each word, one row per word."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


class ItemIndex:
    """Test items by length, with their fingerprints in a multi-index over blocks of bits."""

    def __init__(self, items: list[tuple[int, str]], radius: int = RADIUS, least: float = SIMILARITY):
        self.radius, self.least = radius, least
        self.by_length: dict[int, list[tuple[int, Counter]]] = defaultdict(list)
        bits = defaultdict(list)
        self.word_ids: dict[bytes, int] = {}
        pairs = set()
        for item_id, text in items:
            if words := plain_words(text):
                self.by_length[len(words)].append((item_id, shingles(words)))
                bits[len(words)].append(word_bits(words).sum(axis=0) * 2 > len(words))
                ids = [self.word_ids.setdefault(word, len(self.word_ids)) for word in words]
                pairs.update(zip(ids, ids[1:]))
        self.pairs = np.array(sorted(a * len(self.word_ids) + b for a, b in pairs), np.int64)
        # Similar windows share at least so many shingles with an item of this length.
        self.needed = {n: math.ceil(least * max(n - SHINGLE_WORDS + 1, 1) - 1e-9) for n in self.by_length}
        self.prints = {n: np.packbits(np.array(rows), axis=1).view(np.uint64)[:, 0] for n, rows in bits.items()}
        width = 64 // BLOCKS
        masks = np.array(
            [sum(1 << b for b in chosen) for k in range(min(radius // BLOCKS, width) + 1) for chosen in combinations(range(width), k)],
            np.uint16,
        )
        self.near = {}
        for n, prints in self.prints.items():
            table = np.zeros((BLOCKS, 1 << width), bool)
            for block, values in enumerate(prints.view(np.uint16).reshape(-1, BLOCKS).T):
                for value in np.unique(values):
                    table[block, masks ^ value] = True
            self.near[n] = table

    def matches(self, text: str | None) -> list[tuple[int, int, int, float, int]]:
        """(item_id, first word, words, similarity, differing bits) of every passage that repeats an item.

        Of overlapping windows that match the same item, the most similar one
        counts, at a tie that with fewer differing bits, then the first.
        """
        words = plain_words(text)
        n = len(words)
        ids = np.fromiter(map(self.word_ids.get, words, repeat(-1)), np.int64, n)
        known = np.zeros(n + 1, np.int64)
        first_known = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        if len(first_known) and len(self.pairs):
            codes = ids[first_known] * len(self.word_ids) + ids[first_known + 1]
            at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
            known[first_known[self.pairs[at] == codes] + 1] = 1
        known = np.cumsum(known)
        found = defaultdict(list)
        for origin in range(0, n, STRETCH_WORDS):
            self._search_stretch(words, ids, known, origin, found)
        return sorted(
            (self.by_length[length][item][0], *hit)
            for (length, item), windows in found.items()
            for hit in self.verified(words, min(length, n), self.by_length[length][item][1], windows)
        )

    def _search_stretch(
        self, words: list[bytes], ids: np.ndarray, known: np.ndarray, origin: int, found: dict[tuple, list]
    ) -> None:
        """Add the windows within the radius of an item that start in the stretch of words from ``origin``.

        ``known`` counts the word pairs of items before each word.
        """
        n, sums = len(words), None
        for length in self.by_length:
            width = min(length, n)
            if width < length and width - SHINGLE_WORDS + 1 < self.needed[length]:
                continue  # too short to share enough shingles
            stop = min(origin + STRETCH_WORDS, n - width + 1)
            if stop <= origin:
                continue
            if length > 1:
                starts = np.flatnonzero(known[origin + width:stop + width] - known[origin:stop] >= self.needed[length])
            else:
                starts = np.flatnonzero(ids[origin:stop] >= 0)
            if not len(starts):
                continue
            if sums is None:
                bits = word_bits(words[origin:origin + STRETCH_WORDS + max(self.by_length)])
                sums = np.zeros((len(bits) + 1, 64), np.uint32)
                np.cumsum(bits, axis=0, out=sums[1:], dtype=np.uint32)
            prints = np.packbits((sums[starts + width] - sums[starts]) * 2 > width, axis=1).view(np.uint64)[:, 0]
            blocks = prints.view(np.uint16).reshape(-1, BLOCKS)
            maybe = np.flatnonzero(np.logical_or.reduce([self.near[length][b, blocks[:, b]] for b in range(BLOCKS)]))
            rows_at_once = max(1, PAIRS_AT_ONCE // len(self.prints[length]))
            for first in range(0, len(maybe), rows_at_once):
                rows = maybe[first:first + rows_at_once]
                bits = np.bitwise_count(prints[rows, None] ^ self.prints[length][None])
                for row, item in zip(*np.nonzero(bits <= self.radius)):
                    found[length, int(item)].append((int(bits[row, item]), origin + int(starts[rows[row]])))

    def verified(self, words: list[bytes], length: int, wanted: Counter, windows: list[tuple[int, int]]) -> list[tuple]:
        """Of the candidate windows (bits, start) for one item, those similar enough that don't overlap a better one."""
        alike, equal = [], []
        for bits, at in sorted(windows):
            if any(abs(at - other) < length for other in equal):
                continue  # no window beats an equal one
            score = similarity(shingles(words[at:at + length]), wanted)
            if score == 1.0:
                equal.append(at)
            if score >= self.least:
                alike.append((-score, bits, at))
        taken: list[tuple] = []
        for score, bits, at in sorted(alike):
            if all(abs(at - other[0]) >= length for other in taken):
                taken.append((at, length, -score, bits))
        return taken


def item_passes(benchmark: DataFrame, pass_items: int = PASS_ITEMS) -> list[list[tuple[int, str]]]:
    """The test items in bounded blocks, each searched for in a pass of its own."""
    items = benchmark.select("item_id", "text").filter("text is not null").distinct()
    passes = max(1, math.ceil(items.count() / pass_items))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return [[tuple(row) for row in items.filter(part == i).collect()] for i in range(passes)]


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per passage of ``docs`` that repeats a test item.

    Positions count words without punctuation, from 0. Documents or items
    without words match nothing; repeated items count once.
    """
    found = None
    for items in item_passes(benchmark):

        def start(items=items):
            index = ItemIndex(items, least=least)

            def step(rows: Columns) -> Columns:
                hits = [(doc, *hit) for doc, text in zip(rows["doc_id"], rows["text"]) for hit in index.matches(text)]
                names = [part.split()[0] for part in MATCH.split(", ")]
                return {name: [hit[i] for hit in hits] for i, name in enumerate(names)}

            return step

        part = map_columns(docs.select("doc_id", "text"), start, MATCH)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a folder's documents that repeats an item of its benchmark."""
    return contaminated_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that repeat no test item, with all their columns."""
    for items in item_passes(benchmark):
        docs = docs.filter(~_holds_item(items)("text"))
    return docs


def _holds_item(items: list[tuple[int, str]]):
    @F.pandas_udf("boolean")
    def holds(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(items)
        for texts in parts:
            yield pd.Series([bool(index.matches(text)) for text in texts], dtype=bool)

    return holds

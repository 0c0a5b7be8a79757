"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A text's 64-bit fingerprint holds, per bit, the majority over the hashes of its
word shingles. Texts whose fingerprints differ in few bits are linked, and
connected texts form one group.

Copies share a fingerprint, so the search runs on distinct fingerprints. Two of
them that differ in at most ``r`` of ``r + 1`` blocks of bits agree in one whole
block: fingerprints are shuffled once per block to the shard of its value, and
each shard builds a BK-tree (children keyed by their distance to the parent) in
which a search follows only edges within the radius of the distance at hand.
Trees live in the task of their shard instead of being broadcast, because the
number of fingerprints grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.llm.common import Columns, map_columns, read_table
from acctlake.operators.components import connected_components
from acctlake.session import stage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Pairs (search, tree node) looked at together while walking a tree.
WALK_PAIRS = 1 << 21


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as an unsigned 64-bit number.

    Letters A to Z are lower-cased; words are runs of anything but ASCII white
    space. A text shorter than a shingle is one shingle; a text without words
    (or a null one) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(joined[a:b], SEED)
            for a, b in zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist())
        ],
        dtype=">u8",
    )
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):  # 4 MB of single bits at a time
        part = hashes[first:first + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``text_hash``, and ``simhash``, the fingerprint as a signed long."""

    def start():
        def step(rows: Columns) -> Columns:
            found = np.array([fingerprint(text, shingle_words) for text in rows["text"]], np.uint64)
            return {"doc_id": rows["doc_id"], "text_hash": rows["text_hash"], "simhash": found.view(np.int64)}

        return step

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return map_columns(keyed, start, "doc_id long, text_hash long, simhash long")


class BKTree:
    """A BK-tree over distinct fingerprints, built and searched level by level.

    Node ``i`` holds ``values[i]``; its children are ``child[first[i]:last[i]]``,
    sorted by ``edge``, their distance to it.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.values = values
        self.edge = np.zeros(n, np.int64)
        parent = np.full(n, -1, np.int64)
        waiting, below = np.arange(1, n), np.zeros(max(n - 1, 0), np.int64)
        while len(waiting):
            far = np.bitwise_count(values[waiting] ^ values[below]).astype(np.int64)
            order = np.lexsort((waiting, far, below))
            waiting, below, far = waiting[order], below[order], far[order]
            new = np.ones(len(waiting), bool)
            new[1:] = (below[1:] != below[:-1]) | (far[1:] != far[:-1])
            parent[waiting[new]], self.edge[waiting[new]] = below[new], far[new]
            # The first of each group becomes the child; the others move down to it.
            below = waiting[new][np.cumsum(new) - 1][~new]
            waiting = waiting[~new]
        self.child = np.lexsort((self.edge, parent))[1:]
        owners = parent[self.child]
        self.first = np.searchsorted(owners, np.arange(n), "left")
        self.last = np.searchsorted(owners, np.arange(n), "right")

    def within(self, searched: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in ``searched``, node) at most ``radius`` bits apart, in pieces."""
        todo = [(np.arange(len(searched)), np.zeros(len(searched), np.int64))] if len(self.values) else []
        while todo:
            who, node = todo.pop()
            if len(who) > WALK_PAIRS:
                half = len(who) // 2
                todo += [(who[:half], node[:half]), (who[half:], node[half:])]
                continue
            far = np.bitwise_count(searched[who] ^ self.values[node]).astype(np.int64)
            near = far <= radius
            if near.any():
                yield who[near], node[near]
            count = self.last[node] - self.first[node]
            at = np.repeat(np.arange(len(who)), count)
            place = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
            child = self.child[self.first[node][at] + place]
            follow = np.abs(self.edge[child] - far[at]) <= radius
            if follow.any():
                todo.append((who[at[follow]], child[follow]))


def shard_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a shard lying within ``radius`` of each other.

    Instead of every close pair, each fingerprint is linked to the smallest one
    of its connected part, which keeps all connections and is never longer than
    the shard.
    """
    tree = BKTree(values)
    label = np.arange(len(values))
    step = max(1, WALK_PAIRS // max(len(values), 1))
    for first in range(0, len(values), step):
        for who, node in tree.within(values[first:first + step], radius):
            a, b = who + first, node
            while True:
                low = np.minimum(label[a], label[b])
                apart = label[a] != label[b]
                if not apart.any():
                    break
                high = np.maximum(label[a], label[b])
                np.minimum.at(label, high[apart], low[apart])
                # Labels must be roots when the next links are merged, or a link is lost.
                while (label != (root := label[label])).any():
                    label = root
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked], values[label[linked]]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` has one row per fingerprint in ``simhash``.
    """
    cuts = np.linspace(0, 64, max_bits + 2).astype(int).tolist()
    blocks = F.array(
        *(
            F.struct(
                F.lit(i).alias("block"),
                F.shiftrightunsigned("simhash", lo).bitwiseAND((1 << (hi - lo)) - 1 if hi - lo < 64 else -1).alias("value"),
            )
            for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]))
        )
    )
    keyed = distinct.select("simhash", F.explode(blocks).alias("b")).select("simhash", "b.block", "b.value")
    dealt = keyed.repartition("block", "value").sortWithinPartitions("block", "value", "simhash")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(values: np.ndarray) -> pa.RecordBatch:
            src, dst = shard_links(values.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"])

        key, held = None, []
        for batch in batches:
            simhash, block, value = (batch.column(i).to_numpy() for i in range(3))
            ends = np.flatnonzero((block[1:] != block[:-1]) | (value[1:] != value[:-1])) + 1
            for first, last in zip([0, *ends.tolist()], [*ends.tolist(), len(simhash)]):
                if last == first:
                    continue
                if (block[first], value[first]) != key:
                    if sum(map(len, held)) > 1:
                        yield links(np.concatenate(held))
                    key, held = (block[first], value[first]), []
                held.append(simhash[first:last])
        if sum(map(len, held)) > 1:
            yield links(np.concatenate(held))

    return dealt.mapInArrow(search, "src long, dst long").distinct()


def mark_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The fingerprints of ``docs`` with the ``component`` that each belongs to and its smallest ``doc_id``, ``component_id``."""
    marked = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stage(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("simhash"), max_bits))
    named = distinct.join(groups, distinct.simhash == groups.node, "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("simhash", "component", "component_id"), "simhash")


def duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``max_bits`` differing bits. Null and empty texts share
    fingerprint 0 and are linked like any other. Repeated rows come back
    repeated; a null ``doc_id`` never names a group unless all its members
    lack one.
    """
    return mark_groups(docs, shingle_words, max_bits).select("doc_id", "simhash", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the group of every document of a folder."""
    groups = duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` left when each group of near-duplicates keeps one: the document with the smallest ``doc_id``.

    Documents are told apart by id and text, so a group keeps a text even where
    other groups use the same ids. Rows without a ``doc_id`` can't be named as
    anyone's copy and stay.
    """
    groups = mark_groups(docs).filter("doc_id is not null").groupBy("component")
    kept = groups.agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.doc_id", "first.text_hash")
    keyed = docs.withColumns({"_doc": F.col("doc_id"), "_text": F.xxhash64("text")})
    left = keyed.join(kept, (F.col("_doc") == kept.doc_id) & (F.col("_text") == kept.text_hash), "left_semi")
    return left.dropDuplicates(["_doc", "_text"]).select(docs.columns).unionByName(docs.filter("doc_id is null"))

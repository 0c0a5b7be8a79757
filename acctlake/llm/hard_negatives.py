"""Hard negatives for contrastive training, scored by subset-sum tables.

A hard negative looks much like an anchor but carries another label. How alike
two vectors of whole numbers are is their inner product, which is found by the
method of the Four Russians: for every eight dimensions of an anchor, a table
holds the sums of all 256 subsets of its entries. A candidate's entries are cut
into bit planes, eight dimensions to a byte. Each byte looks up a sum, and
shifting and adding the planes gives the exact product without a multiplication.

All anchors meet all vectors on a grid of tasks: each cell holds one block of
anchors and one share of the vectors, streams the vectors past the anchors and
keeps the few best of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctlake.llm.common import read_table
from acctlake.llm.vectors import fixed_point, is_complete, matrix
from acctlake.session import stage

POSITIVES, NEGATIVES = 5, 3
# A negative's score must lie between these percentages of the positive's.
SHARES = (50, 95)
SCALE = 256
# Anchors that a task holds at once: about 100 MB with 64 dimensions.
ANCHOR_BLOCK = 1 << 17
# Tables of so many anchors stay in the processor's cache.
TILE_ANCHORS, TILE_ROWS = 64, 4096
NONE = np.iinfo(np.int64).min

ROW = "vec_id long, label int, vector array<long>"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions, the sums of every subset of them: (groups, 256, anchors).

    Bit ``i`` of the place in a table stands for the ``i``-th dimension of the group.
    """
    groups = anchors.shape[1] // 8
    tables = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for i in range(8):
        tables[:, 1 << i:2 << i] = tables[:, :1 << i] + anchors.T[i::8, None, :]
    return tables


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Two's complement planes, the sign first, of rows whose length is a multiple of 8: (planes, groups, rows)."""
    low, high = int(vectors.min(initial=0)), int(vectors.max(initial=0))
    width = max(high.bit_length(), (-low - 1).bit_length() if low < 0 else 0) + 1
    planes = [np.packbits((vectors >> bit & 1).astype(np.uint8), axis=1, bitorder="little").T for bit in range(width)[::-1]]
    return np.ascontiguousarray(planes)


def table_scores(planes: np.ndarray, tables: np.ndarray, kind: type) -> np.ndarray:
    """Inner products of all rows with all anchors, (rows, anchors), in the integer type ``kind``."""
    total = None
    for plane in planes:
        part = tables[0].take(plane[0], axis=0)
        for table, byte in zip(tables[1:], plane[1:]):
            part += table.take(byte, axis=0)
        if total is None:
            total = -part.astype(kind)  # the sign's plane counts negative
        else:
            total <<= 1
            total += part
    return total


def _padded(vectors: np.ndarray, length: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, length - vectors.shape[1])))


def _rectangle(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows, shorter ones filled up with zeros to a multiple of 8 entries."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    longest = int(lengths.max(initial=0))
    if (lengths == longest).all():
        return _padded(matrix(column, longest), -(-longest // 8) * 8)
    out = np.zeros((len(column), -(-longest // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


@dataclass
class Cell:
    """A block of anchors and the best rows found for each of their windows of scores so far.

    Arrays are (anchors, windows), and (anchors, windows, kept) for what was found.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    scores: np.ndarray
    found: np.ndarray

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Look at more rows, at most ``TILE_ROWS``."""
        order = np.argsort(ids, kind="stable")  # of equal scores, the first has the smallest id
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        length = max(vectors.shape[1], self.vectors.shape[1])
        vectors, anchors = _padded(vectors, length), _padded(self.vectors, length)
        largest = int(np.abs(anchors).max(initial=0)) * length
        reach = largest * 2 * (int(np.abs(vectors).max(initial=0)) + 1)
        sums = np.int16 if largest < 1 << 15 else np.int32 if largest < 1 << 31 else np.int64
        kind = np.int32 if reach < 1 << 31 else np.int64
        planes = bit_planes(vectors)
        for first in range(0, len(anchors), TILE_ANCHORS):
            tile = slice(first, first + TILE_ANCHORS)
            if self.same_label:
                near = np.flatnonzero(np.isin(labels, self.labels[tile]))
            else:
                near = np.arange(len(ids))
            if not len(near) or not length:
                continue
            scores = np.ascontiguousarray(table_scores(planes[:, :, near], subset_sums(anchors[tile].astype(sums)), kind).T)
            fits = (self.labels[tile, None] == labels[near]) == self.same_label
            fits &= self.ids[tile, None] != ids[near]
            self._keep(tile, scores, fits, ids[near])

    def _keep(self, tile: slice, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        none, rows = np.iinfo(scores.dtype).min, np.arange(len(scores))
        kept = self.scores.shape[2]
        for window in range(self.low.shape[1]):
            low, high = self.low[tile, window, None], self.high[tile, window, None]
            open_ = np.where(fits & (scores >= low) & (scores <= high), scores, none)
            best, names = np.full((len(rows), kept), NONE), np.zeros((len(rows), kept), np.int64)
            for rank in range(kept):
                at = open_.argmax(axis=1)
                value = open_[rows, at]
                if (value == none).all():
                    break
                best[:, rank] = np.where(value == none, NONE, value.astype(np.int64))
                names[:, rank] = ids[at]
                open_[rows, at] = none
            best = np.concatenate([self.scores[tile, window], best], axis=1)
            names = np.concatenate([self.found[tile, window], names], axis=1)
            # The complement puts high scores first, without overflow.
            order = np.lexsort((names, ~best), axis=-1)[:, :kept]
            self.scores[tile, window] = np.take_along_axis(best, order, axis=1)
            self.found[tile, window] = np.take_along_axis(names, order, axis=1)

    def result(self) -> pa.RecordBatch:
        anchor, window, rank = np.nonzero(self.scores != NONE)
        columns = [self.ids[anchor], window, self.found[anchor, window, rank], self.scores[anchor, window, rank]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "window", "vec_id", "score"])


def best_in_windows(anchors: DataFrame, rows: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """For each anchor and window of scores, the ``keep`` best rows of the same label, or of others.

    ``anchors`` has the columns of ``rows`` (``vec_id``, ``label``, ``vector``)
    and ``windows``, an array of (low, high) of the same length in all rows.
    Returns ``anchor_id``, ``window`` (from 0), ``vec_id``, ``score`` and ``rank`` (from 1).
    """
    spark = rows.sparkSession
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    shares = -(-tasks // blocks)
    block = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)) * shares
    share = F.pmod(F.xxhash64(F.lit(2), "vec_id"), F.lit(shares))
    placed = anchors.withColumn("cell", F.explode(F.sequence(block, block + shares - 1)))
    dealt = rows.withColumn("windows", F.lit(None).cast(anchors.schema["windows"].dataType)).withColumn(
        "cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: b * shares + share))
    )
    names = ["cell", "vec_id", "label", "vector", "windows"]
    grid = (
        placed.select(names)
        .unionByName(dealt.select(names))
        .repartitionByRange(blocks * shares, "cell")
        .sortWithinPartitions("cell", F.col("windows").isNull())
    )

    def begin(part: pa.RecordBatch) -> Cell:
        windows = part.column("windows")
        limits = windows.flatten()
        shape = (part.num_rows, len(limits) // part.num_rows)
        low, high = (limits.field(i).to_numpy(zero_copy_only=False).reshape(shape) for i in (0, 1))
        empty = np.full((*shape, keep), NONE)
        ids, labels = (part.column(name).to_numpy(zero_copy_only=False) for name in ("vec_id", "label"))
        order = np.argsort(labels, kind="stable")  # a tile then meets few labels
        vectors = _rectangle(part.column("vector"))
        return Cell(ids[order], labels[order], vectors[order], low[order], high[order], same_label, empty, np.zeros_like(empty))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, cell = None, [], None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            is_row = batch.column("windows").is_null().to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((cells[1:] != cells[:-1]) | (is_row[1:] != is_row[:-1])) + 1
            for a, b in zip([0, *changes.tolist()], [*changes.tolist(), len(cells)]):
                if a == b:
                    continue
                if cells[a] != number:
                    if cell:
                        yield cell.result()
                    number, waiting, cell = cells[a], [], None
                if not is_row[a]:
                    waiting.append(batch.slice(a, b - a))
                    continue
                if waiting:
                    table = pa.Table.from_batches(waiting).combine_chunks()
                    cell, waiting = begin(table.to_batches()[0]), []
                for first in range(a, b, TILE_ROWS) if cell else ():
                    part = batch.slice(first, min(TILE_ROWS, b - first))
                    ids, labels = (part.column(name).to_numpy(zero_copy_only=False) for name in ("vec_id", "label"))
                    cell.search(ids, labels, _rectangle(part.column("vector")))
        if cell:
            yield cell.result()

    found = grid.mapInArrow(search, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: str,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    shares: tuple[int, int] = SHARES,
) -> DataFrame:
    """Hard negatives for the rows of ``rows`` that satisfy the SQL condition ``is_anchor``.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (whole numbers; shorter
    vectors count as filled up with zeros). An anchor's positives are the
    highest scores among the other rows of its label. The negatives of each
    positive are the highest scores of other labels that lie within ``shares``
    percent of the positive's; ties go to the smaller ``vec_id``. Rows with a
    null in any of the three columns take no part. Of rows that repeat a
    ``vec_id``, one is an anchor, and none is a positive of the other.
    """
    usable = stage(rows.select("vec_id", F.col("label").cast("int"), F.col("vector").cast("array<long>")).dropna(), "vectors")
    own = usable.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v"))
    anchors = stage(own.select("vec_id", "v.label", "v.vector"), "anchors")
    every = F.array(F.struct(F.lit(NONE + 1).alias("low"), F.lit(-NONE - 1).alias("high")))
    alike = stage(best_in_windows(anchors.withColumn("windows", every), usable, positives, True), "positives")

    # One window per positive; anchors with fewer get windows that nothing fits.
    low, high = shares
    ranked = alike.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))

    def window(rank):
        score = F.try_element_at("scores", rank)
        # Whole scores n with low * score <= 100 * n <= high * score.
        return F.struct(
            F.coalesce(-F.floor(-score * low / F.lit(100).cast("decimal(3,0)")), F.lit(1)).cast("long").alias("low"),
            F.coalesce(F.floor(score * high / F.lit(100).cast("decimal(3,0)")), F.lit(0)).cast("long").alias("high"),
        )

    limits = ranked.select(F.col("anchor_id").alias("vec_id"), F.transform(F.sequence(F.lit(1), F.lit(positives)), window).alias("windows"))
    found = best_in_windows(anchors.join(limits, "vec_id"), usable, negatives, False)
    pairs = alike.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding of a folder.

    Every seventh row gets a wrong label first, as if its annotator had erred.
    """
    rows = read_table(spark, folder, "embeddings").filter(is_complete("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select("vec_id", label.alias("label"), fixed_point("embedding", SCALE).alias("vector"))
    return mine_hard_negatives(vectors, "vec_id % 50 = 0")

"""Text quality from how well a text compresses with good and with bad examples at hand.

Two Zstandard dictionaries are built, from labelled good and from labelled bad
text. A text that resembles bad text gets smaller with the bad dictionary. The
difference of the two sizes, relative to their sum, becomes a probability by a
logistic calibration on labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.llm.common import Columns, crc_fold, map_columns, read_table, sampled

BLOCK_CHARS = 1000
# Blocks of each label for its dictionary, and documents for the calibration.
DICTIONARY_BLOCKS = 6000
CALIBRATION_DOCUMENTS = 20_000
DICTIONARY_BYTES = 64 * 1024
LEVEL = 1

FOLDS, HELD_OUT = 3, 1


def blocks(text: str | None) -> list[bytes]:
    """A text in UTF-8, in blocks small enough that a dictionary matters in each."""
    text = text or ""
    return [text[i:i + BLOCK_CHARS].encode("utf-8", "surrogatepass") for i in range(0, len(text), BLOCK_CHARS)]


def compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Compression that starts from the given text."""
    options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False, **options).compress


def size_difference(text: str | None, good: Callable, bad: Callable) -> list[float]:
    """The normalised size differences of a text: over all blocks, and that of its worst block.

    Above 0 means that the good dictionary helps more. An empty text has 0.
    """
    sizes = np.array([(len(bad(block)), len(good(block))) for block in blocks(text)], float).reshape(-1, 2)
    if not len(sizes):
        return [0.0, 0.0]
    each = (sizes[:, 0] - sizes[:, 1]) / sizes.sum(axis=1)
    return [float((sizes[:, 0] - sizes[:, 1]).sum() / sizes.sum()), float(each.min())]


@dataclass
class QualityModel:
    good: bytes = b""
    bad: bytes = b""
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def probability(self, differences: np.ndarray) -> np.ndarray:
        """The calibrated probability of good quality, one per row of differences."""
        x = np.column_stack([np.ones(len(differences)), differences])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary of what the samples have in common; plain samples where they are too few for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def calibrate(differences: np.ndarray, quality: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic model of quality, fitted with Newton steps."""
    x = np.column_stack([np.ones(len(differences)), differences])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, x.T @ (quality - p) - 1e-3 * weights)
    return weights


def with_differences(docs: DataFrame, model: QualityModel, extra: str = "") -> DataFrame:
    """``doc_id``, the columns of the DDL ``extra`` and the ``differences`` of every row."""
    carried = ["doc_id", *(part.split()[0] for part in extra.split(", ") if part)]

    def start():
        good, bad = compressor(model.good), compressor(model.bad)

        def step(rows: Columns) -> Columns:
            found = [size_difference(text, good, bad) for text in rows["text"]]
            return {**{name: rows[name] for name in carried}, "differences": found}

        return step

    schema = ", ".join(filter(None, ["doc_id long", extra, "differences array<double>"]))
    return map_columns(docs.select("text", *carried), start, schema)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Dictionaries and calibration from the labelled documents among ``docs``.

    Dictionaries see up to about ``DICTIONARY_BLOCKS`` blocks per label, drawn
    from whole texts; the calibration up to ``CALIBRATION_DOCUMENTS`` documents.
    Without labels of both kinds every text scores one half.
    """
    known = labels.select("doc_id", "quality").filter("quality in (0, 1)").dropDuplicates(["doc_id"])
    count = dict(known.groupBy("quality").count().collect())
    if len(count) < 2:
        return QualityModel()
    drawn = sampled(known, "doc_id", CALIBRATION_DOCUMENTS, sum(count.values()))
    marked = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def start():
        def step(rows: Columns) -> Columns:
            texts = zip(rows["doc_id"], rows["quality"], rows["text"])
            parts = [(doc, at, quality, part) for doc, quality, text in texts for at, part in enumerate(blocks(text))]
            return {name: [part[i] for part in parts] for i, name in enumerate(("doc_id", "at", "quality", "block"))}

        return step

    pieces = map_columns(marked, start, "doc_id long, at int, quality int, block binary")
    there = dict(marked.groupBy("quality").agg(F.sum(F.ceil(F.char_length("text") / BLOCK_CHARS))).collect())
    samples: dict[int, list[bytes]] = {}
    for quality in (0, 1):
        of_label = pieces.filter(F.col("quality") == quality).withColumn("draw", F.xxhash64("doc_id", "at"))
        rows = sampled(of_label, "draw", DICTIONARY_BLOCKS, there.get(quality) or 0)
        samples[quality] = [bytes(row.block) for row in rows.select("block").collect()]
    model = QualityModel(build_dictionary(samples[1]), build_dictionary(samples[0]))
    found = with_differences(marked, model, "quality int").select("quality", "differences").toPandas()
    if found["quality"].nunique() == 2:
        model.weights = calibrate(np.array(found["differences"].tolist()), found["quality"].to_numpy(float))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, the quality ``score`` and ``predicted`` (1 from a score of one half) for every row."""

    def start():
        good, bad = compressor(model.good), compressor(model.bad)

        def step(rows: Columns) -> Columns:
            found = np.array([size_difference(text, good, bad) for text in rows["text"]]).reshape(-1, 2)
            return {"doc_id": rows["doc_id"], "score": model.probability(found)}

        return step

    scored = map_columns(docs.select("doc_id", "text"), start, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document of a folder; one document in three is held out of the training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(crc_fold("doc_id", FOLDS) != HELD_OUT)
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", (crc_fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score", "predicted")

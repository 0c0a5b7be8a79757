"""Quality rules: word, symbol and repetition statistics judged by an isolation forest.

Each text is described by rule statistics (word lengths, shares of symbols,
capitals and repeated words). Trees that split a small random sample at
random values isolate unusual texts after few splits, so a short average path
marks an anomaly. The trees need only a bounded sample of rows; the path length
below which a text is rejected is calibrated on every labelled row.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.llm.common import Columns, map_columns, read_table, sampled

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

FEATURES = 5
TREES = 100
TREE_ROWS = 256
SCORE_BINS = 2000

RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words lying in a run of ``window`` words that the text holds at least twice."""
    n = len(words)
    if n <= window:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    runs = np.zeros(n - window + 1, np.uint64)
    for i in range(window):
        runs = runs * _ODD + ids[i:n - window + 1 + i]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    starts = np.zeros(n + 1, np.int64)
    hit = np.concatenate([order[1:][same], order[:-1][same]])
    hit = np.unique(hit)
    np.add.at(starts, hit, 1)
    np.add.at(starts, hit + window, -1)
    return int((np.cumsum(starts[:n]) > 0).sum())


def rule_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The five counted rules of a text and the features that the forest sees.

    Words are runs of anything but the six ASCII white-space characters. A null
    text counts as empty.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    n_symbols = sum(map(text.count, SYMBOLS))
    lines = Counter(line for line in text.split("\n") if line.strip(SPACES))
    n_dup_lines = sum(lines.values()) - len(lines)
    n_repeat = repeated_words(words)
    chars = max(word_chars, 1)
    upper = sum(map(str.isupper, text)) if text.upper() != text else chars
    features = [
        min(word_chars / max(n_words, 1), 30.0),
        math.sqrt(n_symbols / chars),
        math.sqrt(min(upper / chars, 1.0)),
        math.sqrt(n_repeat / max(n_words, 1)),
        math.sqrt(len(set(words)) / max(n_words, 1)),
    ]
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat], features


@dataclass
class Forest:
    """Isolation trees as arrays: per tree and node the feature, the split value and the path length of a leaf."""

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray
    norm: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The anomaly score of each row, 0 to 1; higher means isolated sooner."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value, path in zip(self.feature, self.value, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(math.log2(len(feature) + 1)) - 1):
                inner = feature[node] >= 0
                right = rows[every, feature[node]] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return 2.0 ** (-total / (len(self.feature) * self.norm))


def expected_path(n: int) -> float:
    """Mean depth at which a random binary tree over ``n`` rows isolates one of them."""
    if n < 2:
        return 0.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n if n > 2 else 1.0


def grow_forest(rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> Forest:
    """Isolation trees over random subsets of ``rows``; an empty sample scores every row alike."""
    rng = np.random.default_rng(seed)
    size = min(tree_rows, len(rows))
    depth = max(1, math.ceil(math.log2(max(size, 2))))
    nodes = 2 ** (depth + 1) - 1
    feature = np.full((trees, nodes), -1, np.int64)
    value = np.zeros((trees, nodes))
    path = np.zeros((trees, nodes))

    def split(tree: int, node: int, part: np.ndarray, level: int) -> None:
        spread = np.flatnonzero(part.max(0) > part.min(0)) if len(part) > 1 and level < depth else []
        if len(spread) == 0:
            path[tree, node] = level + expected_path(len(part))
            return
        f = int(rng.choice(spread))
        at = rng.uniform(part[:, f].min(), part[:, f].max())
        right = part[:, f] >= at
        feature[tree, node], value[tree, node] = f, at
        split(tree, 2 * node + 1, part[~right], level + 1)
        split(tree, 2 * node + 2, part[right], level + 1)

    for tree in range(trees if size else 0):
        split(tree, 0, rows[rng.choice(len(rows), size, replace=False)], 0)
    return Forest(feature, value, path, max(expected_path(size), 1.0))


@dataclass
class RuleModel:
    forest: Forest
    threshold: float


def with_rules(docs: DataFrame, forest: Forest | None, keep: str = "doc_id long") -> DataFrame:
    """Rule statistics of every text and, given a forest, its anomaly score; else its features."""
    carried = [part.split()[0] for part in keep.split(", ")]

    def start():
        def step(rows: Columns) -> Columns:
            found = [rule_statistics(text) for text in rows["text"]]
            out = {name: rows[name] for name in carried}
            for i, name in enumerate(part.split()[0] for part in RULES.split(", ")):
                out[name] = [counts[i] for counts, _ in found]
            features = [f for _, f in found]
            if forest is None:
                out["features"] = features
            else:
                out["anomaly"] = forest.scores(np.array(features)).tolist() if features else []
            return out

        return step

    last = "features array<double>" if forest is None else "anomaly double"
    return map_columns(docs.select("text", *(c for c in carried if c != "text")), start, f"{keep}, {RULES}, {last}")


def base_failed():
    """Texts that fail the fixed rules: too few words, or too many in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )


def best_threshold(bins: list[tuple[int, int, int]]) -> float:
    """The anomaly score above which rejecting rows errs least, from counts (bin, quality, rows).

    Errors on good and on bad rows are weighted alike by class size, except
    that a good row lost counts twice. Without labels of both kinds nothing is
    rejected.
    """
    counts = np.zeros((2, SCORE_BINS + 1))
    for at, quality, rows in bins:
        counts[quality, at] += rows
    if not counts.sum(1).all():
        return 2.0
    lost = counts[1][::-1].cumsum()[::-1] / counts[1].sum()
    passed = 1.0 - counts[0][::-1].cumsum()[::-1] / counts[0].sum()
    error = 2.0 * lost + passed
    at = int(np.argmin(error))
    return at / SCORE_BINS if error[at] < 1.0 else 2.0


def fit_rules(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Grow the forest on about ``TREES * TREE_ROWS`` rows and calibrate its threshold on all labelled rows.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null
    in either are left out.
    """
    sample = sampled(docs, "doc_id", TREES * TREE_ROWS, docs.count())
    features = [row.features for row in with_rules(sample, None).select("features").collect()]
    forest = grow_forest(np.array(features).reshape(-1, FEATURES))
    known = labels.select("doc_id", "quality").filter("quality in (0, 1)").dropDuplicates(["doc_id"])
    scored = with_rules(docs, forest).filter(~base_failed()).select(
        "doc_id", F.floor(F.col("anomaly") * SCORE_BINS).cast("int").alias("bin")
    )
    bins = scored.join(known, "doc_id").groupBy("bin", "quality").count().collect()
    return RuleModel(forest, best_threshold([tuple(row) for row in bins]))


def judge_documents(docs: DataFrame, model: RuleModel, keep: str = "doc_id long") -> DataFrame:
    """Rule statistics, ``base_failed``, the anomaly score and the verdict ``kept`` for every row.

    Null and empty texts have no words and fail the fixed rules. Repeated rows
    are judged one by one; other columns of ``docs`` are ignored.
    """
    judged = with_rules(docs, model.forest, keep).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < model.threshold))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule statistics and the verdict for every document of a folder."""
    docs = read_table(spark, folder, "documents")
    model = fit_rules(docs, read_table(spark, folder, "labels"))
    return judge_documents(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly"
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    model = fit_rules(docs, labels)

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        found = [rule_statistics(text) for text in texts]
        counts = np.array([c for c, _ in found], np.int64).reshape(-1, 5)
        scores = model.forest.scores(np.array([f for _, f in found]).reshape(-1, FEATURES))
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
        return pd.Series(~failed & (scores < model.threshold))

    return docs.filter(passes("text"))

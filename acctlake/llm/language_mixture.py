"""Language identification that allows for several languages in one text.

Each language has a model of letter trigrams. The trigrams of a text are taken
as drawn from a mixture of languages, whose shares expectation-maximisation
estimates from the trigrams' likelihoods. Languages are added one by one, most
promising first, as long as the gain in likelihood outweighs a penalty per
language; the text's language is the one with the largest share.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.llm.common import Columns, crc_fold, map_columns, read_table

UNKNOWN = "und"
BUCKETS = 1 << 16
# Documents per language that the trigram models are learned from.
FIT_DOCUMENTS = 20_000
EM_ROUNDS = 12
# Neighbouring trigrams overlap, so a text holds fewer independent ones than it has trigrams.
OVERLAP = 3.0
PENALTY = 6.0

FOLDS, HELD_OUT = 4, 2

_OTHER = re.compile(r"[\W\d_]+")


def trigrams(text: str | None) -> np.ndarray:
    """Hash buckets of the letter trigrams of a text, word breaks included; empty without a letter."""
    letters = _OTHER.sub(" ", (text or "").lower()).strip()
    # Signs such as ½ and ² count as parts of words in patterns, but are no letters.
    if not any(map(str.isalpha, letters)):
        return np.zeros(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(961748941) + codes[1:-1] * np.uint64(982451653) + codes[2:]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(np.int64)


@dataclass
class LanguageModels:
    """Log-likelihoods per trigram bucket (rows) and language (columns)."""

    names: list[str]
    log_likelihood: np.ndarray

    def shares(self, text: str | None) -> list[tuple[str, float]]:
        """The languages of a text and their shares, largest first; empty without a letter or a model."""
        grams = trigrams(text)
        if not len(grams) or not self.names:
            return []
        bucket, counts = np.unique(grams, return_counts=True)
        log = self.log_likelihood[bucket]
        totals = counts @ log.astype(np.float64)
        chosen, best = np.array([int(totals.argmax())]), None
        alone = float(totals[chosen[0]])
        penalty = 0.5 * PENALTY * np.log(len(grams) / OVERLAP + 1.0)
        shares = np.ones(1)
        if len(self.names) > 1:
            likely = np.exp(log - log.max(axis=1, keepdims=True))
            peak = float(counts @ log.max(axis=1).astype(np.float64))
            order = np.argsort(-_mixture(likely, counts)[0], kind="stable")
            best = alone / OVERLAP
            for size in range(2, len(order) + 1):
                found, fit = _mixture(likely[:, order[:size]], counts)
                gained = (fit + peak) / OVERLAP - (size - 1) * penalty
                if gained <= best:
                    break
                best, chosen, shares = gained, order[:size], found
        ranked = np.argsort(-shares, kind="stable")
        return [(self.names[chosen[i]], float(shares[i])) for i in ranked]


def _mixture(likely: np.ndarray, counts: np.ndarray, rounds: int = EM_ROUNDS) -> tuple[np.ndarray, float]:
    """Mixture shares by expectation-maximisation, and the log-likelihood they reach.

    ``likely`` has a row per different trigram, which occurs ``counts`` times.
    """
    shares = np.full(likely.shape[1], 1.0 / likely.shape[1])
    for _ in range(rounds):
        shares = shares * ((counts / (likely @ shares)) @ likely) / counts.sum()
    return shares, float(counts @ np.log(likely @ shares))


def fit_languages(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> LanguageModels:
    """Trigram models of every value of ``lang``, from at most about ``fit_documents`` texts of each.

    Rows with a null text or language are left out. The models need memory for
    one table of trigram buckets per language.
    """
    known = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    rows = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    names = sorted(rows)
    if not names:
        return LanguageModels([], np.zeros((BUCKETS, 0)))
    limits = F.create_map(*(F.lit(x) for name in names for x in (name, min(1.0, fit_documents / rows[name]))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < limits[F.col("lang")] * (1 << 30)

    def start():
        def step(texts: Columns) -> Columns:
            out: Columns = {"lang": [], "bucket": [], "n": []}
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(texts["lang"], texts["text"]):
                by_lang.setdefault(lang, []).append(trigrams(text))
            for lang, grams in by_lang.items():
                bucket, n = np.unique(np.concatenate(grams), return_counts=True)
                out["lang"] += [lang] * len(bucket)
                out["bucket"] += bucket.tolist()
                out["n"] += n.tolist()
            return out

        return step

    counted = map_columns(known.filter(drawn).select("text", "lang"), start, "lang string, bucket int, n long")
    totals = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((BUCKETS, len(names)))
    counts[totals["bucket"], totals["lang"].map({name: i for i, name in enumerate(names)})] = totals["n"]
    smooth = counts + 0.01 * counts.sum(axis=0) / BUCKETS + 0.01
    return LanguageModels(names, np.log(smooth / smooth.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, its share ``score`` and all ``languages`` with their shares, for every row.

    A null text, or one without a letter, is ``und`` with score 0.
    """

    def start():
        def step(rows: Columns) -> Columns:
            found = [models.shares(text) for text in rows["text"]]
            return {
                "doc_id": rows["doc_id"],
                "lang_pred": [mix[0][0] if mix else UNKNOWN for mix in found],
                "score": [min(mix[0][1], 1.0) if mix else 0.0 for mix in found],
                "languages": [[{"lang": lang, "share": share} for lang, share in mix] for mix in found],
            }

        return step

    schema = "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return map_columns(docs.select("doc_id", "text"), start, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of a folder; one document in four is held out of the training."""
    docs = read_table(spark, folder, "documents")
    models = fit_languages(docs.filter(crc_fold("doc_id", FOLDS) != HELD_OUT))
    found = identify_languages(docs, models)
    return found.withColumn("held_out", crc_fold("doc_id", FOLDS) == HELD_OUT).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )

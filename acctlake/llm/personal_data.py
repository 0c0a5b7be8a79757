"""Personal data in text: e-mail addresses, IP addresses, card and phone numbers.

Spans that meet a kind's exact pattern and checks always count. Looser
candidates (numbers without a country code, spelled-out addresses, digits that
fail a check) are settled by weak supervision: labelers that look at format,
number ranges and known names, context and surroundings each vote for or
against a candidate or abstain; expectation-maximisation estimates how reliable
each labeler is from the votes alone, and the resulting probabilities train a
logistic classifier that makes the final decision. Votes are counted over all
documents; only the counts per vote pattern, a bounded number, reach the driver.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.llm.common import Columns, map_columns, read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]
Votes = tuple[int, int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser candidates.
_SPELLED_EMAIL = re.compile(
    r"(?<![\w.])[A-Za-z0-9._%+-]{1,64} ?(?:\[at\]|\(at\)|\bat\b) ?[A-Za-z0-9-]{1,63}(?: ?(?:\[dot\]|\(dot\)|\bdot\b) ?[A-Za-z]{2,24}\b)+",
    re.IGNORECASE,
)
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|\.[0-9])")

# Words near a span that speak for its kind, and words that speak against any.
CUES = {
    "email": ("mail", "correo", "contact", "kontakt", "write to", "courriel"),
    "ip": ("ip", "server", "host", "address", "login from", "servidor", "serveur"),
    "card": ("card", "visa", "tarjeta", "karte", "carte", "payment", "credit"),
    "phone": ("phone", "tel", "call", "fax", "mobile", "llame", "anruf", "appel"),
}
COUNTER_CUES = ("version", "isbn", "issn", "order", "invoice", "article", "section", "serial", "tracking", "release")
# Endings of host names that mark a real address; two-letter country endings count as well.
ENDINGS = frozenset(("com", "org", "net", "edu", "gov", "info", "biz", "example", "test"))


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their at sign, so long runs of letters cost no repeated scans."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _DOMAIN.match(text, at + 1)):
            end = host.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def exact_spans(text: str) -> list[Span]:
    """Spans that meet the exact pattern and checks of their kind, by kind and start, in code points."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def loose_spans(text: str, exact: list[Span]) -> list[Span]:
    """Further candidates of each kind that overlap no exact span and no other candidate."""
    found: list[Span] = []
    if "dot" in text or "DOT" in text or "Dot" in text:
        found += [("email", *m.span()) for m in _SPELLED_EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(_digits(m[0])) <= 19]
    found += [("phone", *m.span()) for m in _LOCAL_PHONE.finditer(text) if 7 <= len(_digits(m[0])) <= 12]
    # What is taken, as disjoint stretches in order.
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end in sorted(exact, key=lambda span: span[1]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    free: list[Span] = []
    for kind, start, end in found:
        at = bisect_right(starts, start)
        if (at == 0 or ends[at - 1] <= start) and (at == len(starts) or end <= starts[at]):
            starts.insert(at, start)
            ends.insert(at, end)
            free.append((kind, start, end))
    return free


def votes(text: str, span: Span, exact: bool) -> Votes:
    """What the four labelers say of a candidate: 1 for, -1 against, 0 abstains.

    In order: format (the exact pattern, or a failed check), gazetteer (known
    host endings, card issuers and number ranges), context and surroundings.
    """
    kind, start, end = span
    found = text[start:end]
    digits = _digits(found)
    form = 1 if exact else -1 if kind in ("ip", "card") else 0
    if kind == "email":
        ending = re.split(r"\W+", found)[-1].lower()
        known = ending in ENDINGS or len(ending) == 2
    elif kind == "ip":
        first = digits and found.split(".")[0].lstrip("0")
        known = bool(first) and len(first) <= 3 and 1 <= int(first) <= 223
    elif kind == "card":
        known = digits[0] in "3456"
    else:
        known = exact or found[0] == "(" or len(digits) == 10 and len(_digits(found[-4:])) == 4
    near = text[max(0, start - 40):start].lower() + " " + text[end:end + 15].lower()
    context = -1 if any(cue in near for cue in COUNTER_CUES) else int(any(re.search(rf"\b{cue}", near) for cue in CUES[kind]))
    around = text[max(0, start - 1):start] + text[end:end + 1]
    return form, 1 if known else -1, context, -1 if any(c.isalnum() or c in "/_=#" for c in around) else 1


def estimate_reliability(patterns: dict[tuple[str, Votes], int], rounds: int = 50) -> dict[tuple[str, Votes], float]:
    """The probability that a candidate is personal data, per kind and vote pattern.

    Expectation-maximisation over the counts: each labeler has its own chances
    of voting for, against or not at all on true and on false candidates. A few
    imagined votes in favour of honest labelers keep rare cases stable.
    """
    keys = list(patterns)
    count = np.array([patterns[key] for key in keys], float)
    vote = np.array([key[1] for key in keys]) + 1
    kind = np.array([KINDS.index(key[0]) for key in keys])
    truth = 1 / (1 + np.exp(-1.5 * (vote - 1).sum(axis=1)))
    honest = np.array([[4.0, 2.0, 1.0], [1.0, 2.0, 4.0]])  # false, true candidates: votes against, none, for
    for _ in range(rounds):
        log = np.zeros((2, len(keys)))
        for side, weight in enumerate((count * (1 - truth), count * truth)):
            share = np.bincount(kind, weight, len(KINDS)) + 1.0
            log[side] += np.log(share / (np.bincount(kind, count, len(KINDS)) + 2.0))[kind]
            for labeler in range(vote.shape[1]):
                seen = np.bincount(vote[:, labeler], weight, 3) + honest[side]
                log[side] += np.log(seen / seen.sum())[vote[:, labeler]]
        truth = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return dict(zip(keys, truth.tolist()))


def features(kind: str, vote: Votes) -> list[float]:
    """Classifier input: a constant, the kind, and each labeler's vote for and against."""
    return [1.0, *(float(kind == k) for k in KINDS), *(float(v == 1) for v in vote), *(float(v == -1) for v in vote)]


def train_classifier(patterns: dict[tuple[str, Votes], int], steps: int = 30) -> np.ndarray:
    """Weights of a logistic model of the estimated truth, fitted with Newton steps on the pattern counts.

    Where the counts say little, weights stay near those of equally honest
    labelers, of which more must speak for a candidate than against it.
    """
    honest = np.array([-2.5, *[0.0] * len(KINDS), *[1.5] * 4, *[-3.0] * 4])
    weights = honest.copy()
    if not patterns:
        return weights
    truth = estimate_reliability(patterns)
    x = np.array([features(*key) for key in truth])
    y, n = np.array(list(truth.values())), np.array([patterns[key] for key in truth], float)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - (weights - honest)
        bend = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def fit_detector(docs: DataFrame) -> np.ndarray:
    """Classifier weights from the votes on all candidates in all texts of ``docs``."""

    def start():
        def step(rows: Columns) -> Columns:
            seen: Counter = Counter()
            for text in filter(None, rows["text"]):
                exact = exact_spans(text)
                for spans, sure in ((exact, True), (loose_spans(text, exact), False)):
                    seen.update((span[0], votes(text, span, sure)) for span in spans)
            return {"kind": [k for k, _ in seen], "votes": [v for _, v in seen], "n": list(seen.values())}

        return step

    counts = map_columns(docs.select("text"), start, "kind string, votes array<int>, n long")
    rows = counts.groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()
    return train_classifier({(row.kind, tuple(row.votes)): row.n for row in rows})


def all_spans(text: str | None, weights: np.ndarray) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, exact) of a text's personal data, by kind and start; none for a null text."""
    if not text:
        return []
    exact = exact_spans(text)
    added = [
        (*span, False)
        for span in loose_spans(text, exact)
        if np.dot(features(span[0], votes(text, span, False)), weights) > 0
    ]
    return sorted([(*span, True) for span in exact] + added, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_personal_data(docs: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``doc_id`` and the ``spans`` of every row of ``docs``; positions count code points, ends are exclusive."""
    weights = fit_detector(docs) if weights is None else weights

    def start():
        names = ("kind", "start", "end", "exact")

        def step(rows: Columns) -> Columns:
            spans = [[dict(zip(names, span)) for span in all_spans(text, weights)] for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "spans": spans}

        return step

    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int, exact: boolean>>"
    return map_columns(docs.select("doc_id", "text"), start, schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document of a folder.

    Counts and ``base_sha256`` cover the spans of exact patterns, ``spans`` all.
    """
    found = find_personal_data(read_table(spark, folder, "documents"))
    exact = F.filter("spans", lambda span: span["exact"])
    counts = [
        F.size(F.filter(F.transform(exact, lambda span: span["kind"]), _is(kind))).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(exact).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda found: found == kind


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def masked(text: str | None, weights: np.ndarray) -> str | None:
    """The text with each stretch of personal data replaced by its kind in brackets, such as ``[email]``."""
    if not text:
        return text
    parts, at = [], 0
    for kind, start, end, _ in sorted(all_spans(text, weights), key=lambda span: (span[1], -span[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``, and ``n_chars`` recounted where there is such a column."""
    weights = fit_detector(docs)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(text, weights) for text in texts], dtype=object)

    clean = docs.withColumn("text", mask("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean

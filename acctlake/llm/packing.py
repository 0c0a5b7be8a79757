"""Packing of tokenised documents into training sequences by length patterns.

A pattern is a handful of piece lengths that nearly fill a sequence. How often
each pattern is used is fitted to the histogram of lengths by non-negative
least squares and rounded down; what is left over is packed best fit, longest
first. Only the histogram (one count per possible length) reaches the driver:
pieces find their place by their rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acctlake.llm.common import Columns, map_columns, read_table
from acctlake.session import stage

SEQUENCE_TOKENS = 2048
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"
# Partner choices per longest length that the fit weighs against each other.
PARTNERS = 6
FIT_STEPS = 400
# Patterns that leave more of a sequence empty are left to the best-fit step.
LEAST_FILL = 0.995

# Characters of white space in a row from which on the slower library is used.
LONG_SPACE = 100_000

PIECE = "doc_id long, piece int, start long, length long, ids binary"
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file of the ``tokenizers`` library.

    The file's ids follow its merge order, so ``tiktoken`` yields the same ids
    several times faster. Texts that spell out a special token, which only
    ``tokenizers`` knows, take that library, and so do those with white space too
    long for ``tiktoken``.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.exact = Tokenizer.from_file(path)
        self.special = [token.content for token in self.exact.get_added_tokens_decoder().values()]
        visible = {char: byte for byte, char in enumerate(_byte_letters())}
        ranks = {
            bytes(visible[char] for char in token): rank
            for token, rank in self.exact.get_vocab(with_added_tokens=False).items()
            if token not in self.special
        }
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special) or len(text) > LONG_SPACE and _LONG_SPACE.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a vocabulary file, loaded once per Python process."""
    return ByteTokenizer(path)


def token_pieces(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every document, cut into pieces that fit a sequence.

    A document is its ids and a closing id 0; a null text is empty. Only
    documents longer than a sequence are cut, into full pieces after a first one
    that holds the rest. ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def start():
        tokenizer = load_tokenizer(vocabulary)

        def step(rows: Columns) -> Columns:
            out: Columns = {name.split()[0]: [] for name in PIECE.split(", ")}
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = np.append(tokenizer.ids(text or ""), np.uint32(END_ID)).astype("<u4")
                first = (len(ids) - 1) % sequence_tokens + 1
                cuts = [0, *range(first, len(ids) + 1, sequence_tokens)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    for name, value in zip(out, (doc_id, piece, a, b - a, ids[a:b].tobytes())):
                        out[name].append(value)
            return out

        return step

    return map_columns(docs.select("doc_id", "text"), start, PIECE)


def length_patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of two to four lengths that fill a sequence best, as rows of lengths padded with 0.

    Each length present is combined, as the longest, with several choices of
    shorter partners; the last partner is the longest one that still fits.
    """
    present = np.flatnonzero(counts)
    # below[n]: the longest present length of at most n.
    below = np.zeros(capacity + 1, np.int64)
    below[present] = present
    below = np.maximum.accumulate(below)
    rows = set()
    for longest in present[::-1].tolist():
        room = capacity - longest
        if not below[min(room, longest)]:
            continue
        rows.add((longest, int(below[min(room, longest)]), 0, 0))
        for share in np.linspace(0.2, 0.9, PARTNERS):
            second = int(below[min(int(room * share), longest)])
            rest = room - second
            third = int(below[min(rest, longest)]) if second else 0
            if third:
                rows.add((longest, *sorted((second, third, int(below[min(rest - third, longest)])), reverse=True)))
            half = int(below[min(rest // 2, longest)]) if second else 0
            if half:
                rows.add((longest, *sorted((second, half, int(below[min(rest - half, longest)])), reverse=True)))
    patterns = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return patterns[patterns.sum(axis=1) >= LEAST_FILL * capacity]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the length counts, rounded down.

    Solved by accelerated projected gradient steps; the misfit per length is
    scaled by its count, so rare lengths matter as much as common ones.
    """
    if not len(patterns):
        return np.zeros(0, np.int64)
    scale = 1.0 / np.sqrt(np.maximum(counts, 1.0))
    scale[0] = 0.0  # padding
    slots = patterns.ravel()
    use = np.bincount(slots, minlength=len(counts))
    # Each pattern's own step size: it meets at most 4 slots, each shared by `use` patterns.
    pace = 1.0 / (4.0 * (scale[patterns] ** 2 * use[patterns]).sum(axis=1))
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(FIT_STEPS):
        held = np.bincount(slots, weights=np.repeat(ahead, 4), minlength=len(counts))
        misfit = scale ** 2 * (held - counts)
        new = np.maximum(ahead - pace * misfit[patterns].sum(axis=1), 0.0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return np.floor(x).astype(np.int64)


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(repeats, lengths) of the sequences that hold ``counts[n]`` pieces of each length ``n``.

    The work depends on the number of different lengths, not on the number of
    pieces: equal sequences are planned once with a repeat count.
    """
    left = counts.astype(np.int64).copy()
    plan: list[tuple[int, tuple[int, ...]]] = []

    def take(lengths: tuple[int, ...], repeats: int) -> None:
        for length in lengths:
            left[length] -= repeats
        plan.append((repeats, lengths))

    def most(lengths: tuple[int, ...]) -> int:
        return min(int(left[n]) // lengths.count(n) for n in set(lengths))

    if left[capacity]:
        take((capacity,), int(left[capacity]))
    patterns = length_patterns(left, capacity)
    repeats = fit_repeats(patterns, left)
    for row in np.lexsort((-repeats, -patterns.sum(axis=1))):
        lengths = tuple(int(n) for n in patterns[row] if n)
        if times := min(int(repeats[row]), most(lengths)):
            take(lengths, times)
    while True:
        present = np.flatnonzero(left)
        if not len(present):
            return plan
        lengths = [int(present[-1])]
        left[lengths[0]] -= 1
        room = capacity - lengths[0]
        while room:
            fitting = np.flatnonzero(left[:room + 1])
            if not len(fitting):
                break
            best = int(fitting[-1])
            # A pair may fill the gap better than the longest single piece.
            others = fitting[np.maximum(np.searchsorted(fitting, room - fitting, "right") - 1, 0)]
            sums = np.where((others + fitting <= room) & ((others != fitting) | (left[fitting] > 1)), others + fitting, 0)
            if sums.max() > best:
                best = int(max(fitting[sums.argmax()], others[sums.argmax()]))
            lengths.append(best)
            left[best] -= 1
            room -= best
        for length in lengths:
            left[length] += 1
        take(tuple(lengths), most(tuple(lengths)))


@dataclass
class Slots:
    """Where the pieces of each length go: piece ``rank`` of a length lies in the slot whose range holds it.

    Sorted by ``key`` = length and first rank in that slot.
    """

    length: np.ndarray
    first_rank: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lo = np.searchsorted(self.length, length, "left")
        hi = np.searchsorted(self.length, length, "right")
        while True:  # binary search for the last slot that starts at or before the rank
            open_ = hi - lo > 1
            if not open_.any():
                break
            mid = (lo + hi) // 2
            early = self.first_rank[np.minimum(mid, len(self.length) - 1)] <= rank
            lo, hi = np.where(open_ & early, mid, lo), np.where(open_ & ~early, mid, hi)
        return self.first_sequence[lo] + rank - self.first_rank[lo], self.offset[lo]


def sequence_slots(plan: list[tuple[int, tuple[int, ...]]]) -> Slots:
    """The slots of a plan, with sequences numbered in its order."""
    rows, ranks, sequence = [], {}, 0
    for repeats, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + repeats
            offset += length
        sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Slots(*table.T)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, whose ``length`` is 1 to ``capacity``.

    Each sequence is filled without gaps from offset 0. Other columns pass
    through and may be large: only the lengths are sorted. Pieces of equal
    length may trade places, so any repeated rows are placed apart.
    """
    spark = pieces.sparkSession
    names = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    whole = stage(pieces.select(*names, F.monotonically_increasing_id().alias("_piece"), F.rand(11).alias("_tie")), "pieces")
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Ties are dealt at random, so that a length held by many pieces spreads over partitions.
    ordered = stage(
        whole.select("_piece", "length", "_tie")
        .repartitionByRange(parts, "length", "_tie")
        .sortWithinPartitions("length")
        .withColumn("_row", F.monotonically_increasing_id())
        .drop("_tie"),
        "pieces-by-length",
    )
    # A partition holds one run of lengths: at most as many rows as lengths and partitions together.
    runs = (
        ordered.groupBy(F.shiftright("_row", 33).alias("part"), "length")
        .agg(F.min("_row").alias("first"), F.count("*").alias("n"))
        .toPandas()
        .sort_values(["length", "part"])
    )
    counts = np.bincount(runs["length"], weights=runs["n"], minlength=capacity + 1).astype(np.int64)
    slots = sequence_slots(plan_sequences(counts, capacity))
    before = (runs.groupby("length")["n"].cumsum() - runs["n"]).to_numpy()
    order = np.argsort(runs["first"].to_numpy())
    firsts, before = runs["first"].to_numpy()[order], before[order]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, row: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(firsts, row.to_numpy(), "right") - 1
        sequence, offset = slots.place(length.to_numpy(), before[run] + row.to_numpy() - firsts[run])
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    places = ordered.select("_piece", placed("length", "_row").alias("_at")).select("_piece", "_at.*")
    return whole.join(places, "_piece").select(*names, "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place in a sequence, its token ids and their checksum.

    The tokens of a sequence are the ``ids`` of its pieces, joined by ``offset``.
    """
    pieces = token_pieces(docs, vocabulary, sequence_tokens).withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(pieces, sequence_tokens).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The places and checksums of a folder's documents, packed with the vocabulary in ``$TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read_table(spark, folder, "documents"), vocabulary).drop("ids")

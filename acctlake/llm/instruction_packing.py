"""Packing of training examples into sequences under several limits at once.

A training sequence holds so many tokens, so many segments (an attention mask
has one block for each), and so many tokens that bear loss: a prompt bears none,
a response does. Filling it is vector bin packing. The next piece is the one
whose needs point most nearly where the sequence still has room, by the dot
product of both, so short examples end up beside long ones and no limit is
reached long before the others.

A sequence is padded to its full length unless it ends at a power of two, for
which training has shapes of its own. So the last piece is cut where the
sequence is full, or where the largest power of two within reach lies; the rest
of it goes to another sequence. No sequence needs padding.

Every task packs the examples it reads, a few million tokens at a time.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acctlake.llm.common import read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# Tokens packed together: enough choice for full sequences, little memory.
WINDOW_TOKENS = 1 << 22
# Parts of words whose ids are remembered, in about 130 MB.
KNOWN_PARTS = 600_000
OUTPUT_ROWS = 1 << 14

# Letters that have one lower-case form and no parts, besides those of ASCII.
LATIN = "À-ÖØ-öø-įı-ɏ"
PLAIN = re.compile(f"[!-~{LATIN}]+")
# How the vocabulary splits texts; before all else, a word with any other character stays whole.
PARTS = re.compile(
    rf"(?<![^ \t\r\n])[!-~{LATIN}]*+[^ \t\r\n!-~{LATIN}][^ \t\r\n]*+"
    rf"|'(?:[sStTmMdD]|[rRvV][eE]|[lL][lL])|[a-zA-Z{LATIN}]+|[0-9]|[^ \t\r\na-zA-Z0-9{LATIN}]+"
)
# Characters of a very long text that are split at once.
STRETCH = 1 << 20

PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "loss_tokens long"
)


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class WordTokenizer:
    """Token ids, as little-endian unsigned 32-bit numbers, of a vocabulary that never joins words.

    Words are split by the vocabulary's own rule, and each part is encoded once
    and then looked up. Words with other characters than those of ``LATIN`` are
    left whole to the ``tokenizers`` library, as are texts that may spell a
    special token.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.shown = dict(enumerate(_byte_letters()))
        self.known: dict[str, bytes] = {}

    def encode(self, part: str) -> bytes:
        if PLAIN.fullmatch(part):
            ids = [token.id for token in self.model.tokenize(part.lower().encode().decode("latin-1").translate(self.shown))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if "<|" in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        out, start = [], 0
        while start < len(text):
            end = text.find(" ", start + STRETCH)
            end = len(text) if end < 0 else end
            parts = PARTS.findall(text, start, end)
            if len(self.known) > KNOWN_PARTS:
                self.known = {}
            for part in set(parts).difference(self.known):
                self.known[part] = self.encode(part)
            out.append(b"".join(map(self.known.__getitem__, parts)))
            start = end
        return b"".join(out)


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once per Python process."""
    return WordTokenizer(path)


@dataclass
class Pool:
    """Stretches of examples that wait for a sequence, grouped by their size.

    A stretch is (example, start, end). Stretches with equally many tokens and
    loss-bearing tokens are alike to the packing, so it only weighs their sizes.
    """

    prompts: list[int]
    limits: Limits
    waiting: dict[tuple[int, int], list[tuple[int, int, int]]] = field(default_factory=lambda: defaultdict(list))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros((0, 2), np.int64))
    # Shares of the limits that each size needs, as vectors of length one.
    needs: np.ndarray = field(default_factory=lambda: np.zeros((0, 3)))
    left: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))
    place: dict[tuple[int, int], int] = field(default_factory=dict)

    def loss(self, example: int, start: int, end: int) -> int:
        """Loss-bearing tokens of a stretch: those behind the prompt."""
        return max(0, end - max(start, self.prompts[example]))

    def shares(self, tokens: int, segments: int, loss: int) -> np.ndarray:
        limits = self.limits
        return np.array([tokens / limits.tokens, segments / limits.segments, loss / limits.loss_tokens])

    def put(self, stretch: tuple[int, int, int]) -> None:
        size = (stretch[2] - stretch[1], self.loss(*stretch))
        if size not in self.place:
            self.place[size] = len(self.place)
            if len(self.place) > len(self.sizes):
                more = max(64, len(self.sizes))
                self.sizes = np.concatenate([self.sizes, np.zeros((more, 2), np.int64)])
                self.needs = np.concatenate([self.needs, np.zeros((more, 3))])
                self.left = np.concatenate([self.left, np.zeros(more, bool)])
            self.sizes[self.place[size]] = size
            need = self.shares(size[0], 1, size[1])
            self.needs[self.place[size]] = need / np.linalg.norm(need)
        self.waiting[size].append(stretch)
        self.left[self.place[size]] = True

    def take(self, at: int) -> tuple[int, int, int]:
        size = tuple(self.sizes[at].tolist())
        stretch = self.waiting[size].pop()
        self.left[at] = bool(self.waiting[size])
        return stretch

    def choose(self, tokens: int, segments: int, loss: int) -> int | None:
        """The size that suits the room left in a sequence best, or None if nothing is left.

        A size that fills the tokens exactly wins outright. Else sizes that fit
        come first. If none does, or only one segment is left, it is one that
        has to be cut.
        """
        sizes = self.sizes
        fits = self.left & (sizes[:, 0] <= tokens) & (sizes[:, 1] <= loss)
        exact = fits & (sizes[:, 0] == tokens)
        if exact.any():
            return int(exact.argmax())
        longer = self.left & (sizes[:, 0] > tokens)
        among = next((some for some in ((longer, fits) if segments == 1 else (fits, self.left)) if some.any()), self.left)
        if not among.any():
            return None
        return int(np.where(among, self.needs @ self.shares(tokens, segments, loss), -1.0).argmax())

    def cut(self, stretch: tuple[int, int, int], tokens: int, loss: int) -> tuple[int, int, int] | None:
        """The part of a stretch that fits; the rest waits again."""
        example, start, end = stretch
        fit = min(end, start + tokens, max(start, self.prompts[example]) + loss)
        if fit < end:
            self.put((example, fit, end))
        return (example, start, fit) if fit > start else None


def whole_length(filled: int, full: int) -> int:
    """The longest length up to ``filled`` that needs no padding: the full one or a power of two."""
    return full if filled == full else 1 << filled.bit_length() - 1


def pack(lengths: list[int], prompts: list[int], limits: Limits) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of stretches (example, start, end) that together hold every token once."""
    pool = Pool(prompts, limits)
    for example, length in enumerate(lengths):
        if length:
            pool.put((example, 0, length))
    while True:
        sequence, tokens, loss = [], limits.tokens, limits.loss_tokens
        while tokens and len(sequence) < limits.segments:
            at = pool.choose(tokens, limits.segments - len(sequence), loss)
            if at is None or not (part := pool.cut(pool.take(at), tokens, loss)):
                break
            sequence.append(part)
            tokens -= part[2] - part[1]
            loss -= pool.loss(*part)
        if not sequence:
            return
        excess = limits.tokens - tokens - whole_length(limits.tokens - tokens, limits.tokens)
        while excess:
            example, start, end = sequence.pop()
            keep = max(start, end - excess)
            pool.put((example, keep, end))
            excess -= end - keep
            if keep > start:
                sequence.append((example, start, keep))
        yield sequence


def pack_examples(examples: DataFrame, vocabulary: str, limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """The place of every piece of every example in a training sequence.

    An example is the ids of its ``prompt`` column, if one is named, and of its
    ``text``, then the closing id 1; nulls count as empty. The closing id and
    those of the text bear loss. Returns ``doc_id`` and, per piece, ``start`` in
    its example, ``length``, ``ids_crc32`` of its little-endian unsigned 32-bit
    ids, ``doc_tokens`` of the example, ``sequence_id``, ``offset`` there (gapless
    from 0) and ``loss_tokens``. Repeated rows are packed as often as they occur.
    """
    names = [part.split()[0] for part in PIECE.split(", ")]
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary)
        sequence_id = TaskContext.get().partitionId() << 33
        doc_ids, ids, prompts, tokens = [], [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            rows = []
            for sequence in pack([len(x) // 4 for x in ids], prompts, limits):
                offset = 0
                for example, a, b in sequence:
                    loss = max(0, b - max(a, prompts[example]))
                    whole = len(ids[example]) // 4
                    checksum = zlib.crc32(memoryview(ids[example])[4 * a:4 * b])
                    rows.append((doc_ids[example], a, b - a, checksum, whole, sequence_id, offset, loss))
                    offset += b - a
                sequence_id += 1
                if len(rows) >= OUTPUT_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        for batch in batches:
            for doc_id, before, text in zip(*batch.columns):
                asked = tokenizer.ids(before.as_py() or "")
                ids.append(asked + tokenizer.ids(text.as_py() or "") + end)
                doc_ids.append(doc_id.as_py())
                prompts.append(len(asked) // 4)
                tokens += len(ids[-1]) // 4
                if tokens >= WINDOW_TOKENS:
                    yield from packed()
                    doc_ids, ids, prompts, tokens = [], [], [], 0
        yield from packed()

    before = F.col(prompt) if prompt else F.lit(None).cast("string")
    return examples.select("doc_id", before.alias("prompt"), "text").mapInArrow(run, PIECE)


def packed_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The packing of a folder's documents, which have no prompts, with the vocabulary in ``$TOKENIZER_DIR``."""
    return pack_examples(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

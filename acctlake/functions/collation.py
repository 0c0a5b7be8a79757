"""Comparisons that ignore case and accents.

The account data compares strings the way a case- and accent-insensitive
database collation does: ``'Gómez' = 'gomez'``, ``'Peña' = 'pena'``,
``'Straße' = 'strasse'``, while trailing spaces still count. Spark's ICU
collation ``UNICODE_CI_AI`` has exactly these rules, so every comparison goes
through :func:`ci`. Stored data keeps its plain spelling; the collation is only
applied where values are compared, so scans still push plain filters down.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def ci(col: str | Column) -> Column:
    """The column under the case- and accent-insensitive collation."""
    return F.collate(F.col(col) if isinstance(col, str) else col, COLLATION)


def ci_equals(col: str | Column, word: str) -> Column:
    """True when the column equals ``word`` ignoring case and accents; NULL stays NULL."""
    return ci(col) == F.lit(word)


def is_state(col: str | Column, state: str) -> Column:
    """NULL-safe test used by the state rules: NULL is never the state."""
    return F.coalesce(ci_equals(col, state), F.lit(False))


def same_ci(a: str | Column, b: str | Column) -> Column:
    """NULL-safe collated equality: two NULLs are equal, NULL differs from any value."""
    return ci(a).eqNullSafe(ci(b))


def group_spellings(
    df: DataFrame,
    keys: list[str],
    collated: str,
    sums: list[str],
) -> DataFrame:
    """Merge groups whose ``collated`` values are equal ignoring case and accents.

    ``df`` already holds one row per plain spelling (a small, pre-aggregated
    table); counts in ``sums`` are added up and each merged group is shown by
    its smallest stored spelling in code-point order. Aggregating on the plain
    value first keeps the big aggregation on a hashable key.
    """
    grouped = df.groupBy(*keys, ci(collated).alias("_ck")).agg(
        F.min(collated).alias(collated), *[F.sum(c).alias(c) for c in sums]
    )
    return grouped.select(*keys, F.col(collated).cast("string").alias(collated), *sums)


# Signs without case, accents or variants, each equal to itself only unless another character decomposes to it.
_PLAIN_NAMES = (
    "HANGUL SYLLABLE", "TANGUT", "KHITAN", "NUSHU", "EGYPTIAN", "ANATOLIAN", "CUNEIFORM SIGN", "BAMUM LETTER", "SIGNWRITING",
)
_RARE_IDEOGRAPHS = (range(0x3400, 0x4E00), range(0x20000, 0x40000))
# Letters that ligatures without a Unicode decomposition are made of.
_LIGATURE_PARTS = "abcdefghijklmnopqrstuvwxyzŋɕʃʑʒ"


def compared_characters() -> list[str]:
    """Every assigned character that may equal another one under the collation, or be ignored by it."""
    assigned = (c for c in map(chr, range(0x110000)) if unicodedata.category(c) not in ("Cn", "Co", "Cs"))
    plain = {chr(c) for block in _RARE_IDEOGRAPHS for c in block if unicodedata.decomposition(chr(c)) == ""}
    return [
        c
        for c in assigned
        if c not in plain and (unicodedata.category(c)[0] in "MC" or not unicodedata.name(c, "").startswith(_PLAIN_NAMES))
    ]


@dataclass(frozen=True)
class KeyTables:
    """How :func:`fold` rewrites characters.

    ``source`` and ``target`` are for ``translate``: each character becomes the
    one at the same place that stands for all equal ones, and those beyond the
    end of ``target``, which the collation ignores, are dropped. ``ignored`` are
    the ASCII characters among these. ``spelled`` holds the characters equal to
    several others, and what to write instead; ``joined`` has the sequences that
    are equal to a single letter, and that letter.
    """

    source: str
    target: str
    ignored: str
    spelled: dict[str, str]
    joined: dict[str, str]


@lru_cache(maxsize=1)
def key_tables() -> KeyTables:
    """The tables of the folded key, read from the collation itself by one small job per Python process."""
    whole = {c: unicodedata.normalize("NFKC", c) for c in compared_characters()}
    pairs = [a + b for a in _LIGATURE_PARTS for b in _LIGATURE_PARTS]
    # Spelled-out forms take part too, so that a character's class shows what it is equal to.
    words = list(dict.fromkeys([*whole, *whole.values(), *pairs]))
    rows = SparkSession.active().createDataFrame(pd.DataFrame({"word": words}))
    # Dealt out in parts that stay apart, as comparing takes long.
    classes = rows.repartition(16, ci("word")).groupBy(ci("word")).agg(F.collect_list("word")).collect()
    ignored, single, spelled, joined = set(), {}, {}, {}
    for _, group in classes:
        letters = [word for word in group if len(word) == 1]
        if "\u0301" in group:
            ignored.update(letters)
            continue
        first = min(letters, default="", key=lambda c: (c.isupper(), c))
        single |= dict.fromkeys(letters, first)
    for _, group in classes:
        # Without its ignored characters, a form of one letter says nothing new.
        forms = {"".join(single.get(c, c) for c in word if c not in ignored) for word in group if len(word) > 1 and not set(word) <= ignored}
        long = sorted((form for form in forms if len(form) > 1), key=lambda form: (len(form), form))
        if "a" <= (letter := min(group)).lower() <= "z" and len(letter) == 1:
            joined |= dict.fromkeys(long, letter.lower())
        elif long:
            spelled |= {c: long[0] for c in group if len(c) == 1 and c not in long[0]}
    # A form may itself hold characters that are spelled out.
    for c, form in spelled.items():
        while (longer := "".join(spelled.get(x, x) for x in form)) != form:
            form = longer
        spelled[c] = form
    moved = [c for c, first in single.items() if c != first and c not in spelled]
    dropped = "".join(sorted(ignored))
    return KeyTables(
        "".join(moved) + dropped, "".join(single[c] for c in moved), "".join(filter(str.isascii, dropped)), spelled, joined
    )


def fold(col: str | Column) -> Column:
    """A plain string that is equal for any two values the collation treats as equal.

    Each character is replaced by the one that stands for all equal ones,
    ligatures are written out, and what the collation ignores is dropped. It
    may also equate values that the collation keeps apart, so it serves as a
    hash key that groups candidates; the exact comparison stays with
    :func:`ci`. Built-in expressions only; most values are plain ASCII and need
    no table. Syllables written as separate Hangul letters are not joined.
    """
    c = F.col(col) if isinstance(col, str) else col
    tables = key_tables()
    plain = F.translate(F.lower(c), tables.ignored, "")
    moved = F.translate(c, tables.source, tables.target)
    for sequence, letter in tables.joined.items():
        moved = F.replace(moved, F.lit(sequence), F.lit(letter))
    forms = F.str_to_map(F.lit("\x01".join(map("\x02".join, tables.spelled.items()))), F.lit("\x01"), F.lit("\x02"))
    spelled = F.array_join(F.transform(F.split(moved, ""), lambda x: F.coalesce(F.try_element_at(forms, x), x)), "")
    has_spelled = F.translate(moved, "".join(tables.spelled), "") != moved
    return F.when(F.octet_length(c) == F.char_length(c), plain).otherwise(F.when(has_spelled, spelled).otherwise(moved))


def ci_match(a: str | Column, b: str | Column) -> Column:
    """Exact collated equality as a join filter (FALSE for NULL), kept out of the join keys.

    Byte-equal strings short-circuit, so the collation (an ICU comparison per
    pair) only runs for pairs that fold alike but are spelled differently.
    """
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return F.coalesce((ca == cb) | (ci(ca) == ci(cb)), F.lit(False))


def sql_fold(expr: str) -> str:
    """A SQL expression (DuckDB dialect) folding ``expr`` the way the collation compares it.

    Used by the reference SQL that checks the jobs: lower case, accents
    stripped, and the letters without a decomposition mapped like the
    collation maps them.
    """
    folded = f"strip_accents(lower({expr}))"
    for letter, base in (("ß", "ss"), ("ø", "o"), ("æ", "ae"), ("œ", "oe"), ("đ", "d"), ("ł", "l")):
        folded = f"replace({folded}, '{letter}', '{base}')"
    return folded

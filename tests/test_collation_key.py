"""The plain key that blocks collated comparisons agrees with the collation."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from acctlake.functions.collation import ci, compared_characters, fold
from acctlake.functions.expressions import as_of_literal, instant_literal, whole_days_between
from acctlake.operators.constraints import shared_values


def test_equal_characters_have_equal_keys(spark):
    assigned = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) not in ("Cn", "Cs")]
    words = spark.createDataFrame(pd.DataFrame({"c": assigned})).select("c", F.concat(F.lit("x"), "c", F.lit("y")).alias("word"))
    keys = words.withColumn("key", fold("word")).groupBy(ci("word")).agg(F.count_distinct("key").alias("keys"))
    assert keys.where("keys > 1").count() == 0
    # Ideographs and syllables stay apart, and so does nearly everything else that differs.
    apart = words.groupBy(fold("word")).agg(F.count_distinct(ci("word")).alias("words")).where("words > 1")
    assert apart.count() < 20


def test_equal_words_have_equal_keys(spark):
    """Words spelled with random characters equal to their letters, with ignored ones between them."""
    letters = spark.createDataFrame(pd.DataFrame({"c": compared_characters()})).withColumn("k", ci("c"))
    like = {k: group for k in "aelnosu1 -" if (group := [r.c for r in letters.where(F.col("k") == k).collect()])}
    ignored = [r.c for r in letters.where(F.col("k") == "").collect()]
    rng = random.Random(4)
    rows = []
    for i in range(300):
        plain = [rng.choice(list(like)) for _ in range(8)]
        rows += [(i, "".join(rng.choice(like[c]) + (rng.choice(ignored) if rng.random() < 0.2 else "") for c in plain)) for _ in range(4)]
    words = spark.createDataFrame(rows, "id int, word string").withColumn("key", fold("word"))
    equal = words.groupBy("id", ci("word").alias("k")).agg(F.count_distinct("key").alias("keys"), F.count("*").alias("n"))
    assert equal.where("n > 1").count() > 250
    assert equal.where("keys > 1").count() == 0


def test_names_equal_under_the_collation_are_found(spark):
    names = ["nguyễn", "Nguyen", "Đặng", "dang", "Ǿrsted", "orsted", "Ανδρέας", "ανδρεας", "ﬁ", "fi", "Straße", "STRASSE", "ana1", "ana１", "de la cruz", "de\u00a0la\u00ad cruz", "col·legi", "collegi", "único", "otro"]
    rows = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    assert {r.id for r in shared_values(rows, "id", "name", collated=True).collect()} == set(range(18))


def test_times_keep_their_fraction(spark):
    a, b = dt.datetime(2025, 1, 1, 0, 0, 0, 500000), dt.datetime(2025, 1, 11)
    row = spark.range(1).select(
        whole_days_between(as_of_literal(a), as_of_literal(b)).alias("days"), F.unix_micros(instant_literal(a)).alias("micros")
    ).first()
    assert row.days == 9 and row.micros % 1_000_000 == 500_000

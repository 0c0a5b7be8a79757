"""Sign-ups registered one by one in arrival order, worked out for the whole batch at once.

Each sign-up is an insert of its own: it is refused if it breaks a constraint,
or if a stored user or an earlier accepted sign-up has the same username or
email address. Whether a row is accepted thus depends on the rows before it. In
every round, the sign-ups that come first for both of their values are accepted
and all others with one of these values are refused. Only rows that wait for a
row that is itself undecided need another round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlake.functions.collation import ci, fold
from acctlake.session import stage


def add_value_class(rows: DataFrame, col: str, name: str) -> DataFrame:
    """Add ``name``: one spelling that stands for all values of ``col`` in ``rows`` equal ignoring case and accents."""
    spellings = rows.where(F.col(col).isNotNull()).select(F.col(col).alias("_v")).distinct()
    classes = spellings.withColumn(name, F.min("_v").over(Window.partitionBy(fold("_v"), ci("_v"))))
    return rows.join(classes, F.col(col) == F.col("_v"), "left").drop("_v")


def accept_in_order(rows: DataFrame, order: str, values: list[str]) -> DataFrame:
    """The rows (column ``order``) that are accepted when rows come in one by one and no value may be repeated.

    ``order`` is unique; NULL values never clash. Every round is written to the
    shared scratch folder, so plans stay short.
    """
    open_ = stage(rows.select(order, *values), "open-rows")
    accepted = open_.select(order).where("false")
    while open_.take(1):
        marked = open_
        for value in values:
            first = open_.where(F.col(value).isNotNull()).groupBy(value).agg(F.min(order).alias(f"_first_{value}"))
            marked = marked.join(first, value, "left")
        is_first = F.lit(True)
        for value in values:
            is_first = is_first & (F.coalesce(f"_first_{value}", order) == F.col(order))
        marked = stage(marked.withColumn("_accepted", is_first), "marked-rows")
        new = marked.where("_accepted")
        accepted = accepted.union(new.select(order))
        left = marked.where(~F.col("_accepted")).select(order, *values)
        for value in values:
            left = left.join(new.select(value).where(F.col(value).isNotNull()), value, "left_anti")
        open_ = stage(left, "open-rows")
    return accepted

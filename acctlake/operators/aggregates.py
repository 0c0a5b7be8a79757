"""Counts and domain reports.

Grouping on a collated string sorts, so every report first aggregates on the
plain stored value (a hash aggregation with map-side partial counts, which also
absorbs hot keys) and only then merges the few distinct spellings under the
case- and accent-insensitive collation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlake.functions.collation import ci, fold, group_spellings
from acctlake.functions.expressions import instant_literal, utc_day


def row_counts(**tables: DataFrame) -> DataFrame:
    """``COUNT(*)`` per table, repeated rows included; an empty table gives 0."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def blank(col: str) -> Column:
    """NULL or the empty string; a value of only spaces is not blank."""
    return F.col(col).isNull() | (F.col(col) == F.lit(""))


def any_blank(cols: list[str]) -> Column:
    cond = blank(cols[0])
    for c in cols[1:]:
        cond = cond | blank(c)
    return cond


def blank_name_count(users: DataFrame) -> DataFrame:
    """Users without a first or last name, repeated rows included."""
    return users.agg(
        F.count(F.when(any_blank(["nombre", "apellido"]), F.lit(1))).alias("usuarios_sin_nombre_o_apellido")
    )


def string_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` ignoring case and accents, each shown by its smallest spelling."""
    spellings = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return group_spellings(spellings, [], col, ["_n"]).select(F.col(col).alias("value"))


def domain_values(users: DataFrame, creds: DataFrame) -> DataFrame:
    """Distinct values of user state, credential state and active flag."""
    user_states = string_domain(users, "estado").select(F.lit("usuario.estado").alias("column_name"), "value")
    cred_states = string_domain(creds, "estado").select(
        F.lit("credencial_acceso.estado").alias("column_name"), "value"
    )
    flags = users.select(F.col("activo").cast("string").alias("value")).distinct().select(
        F.lit("usuario.activo").alias("column_name"), "value"
    )
    return user_states.unionByName(cred_states).unionByName(flags)


def logins_by_state(creds: DataFrame, lo: dt.datetime, hi: dt.datetime, more_than: int) -> DataFrame:
    """Credentials per state with a last login in [lo, hi], keeping groups above the threshold.

    The threshold applies to the count of non-NULL states, so the NULL group
    never passes a non-negative threshold; ``total`` counts every row.
    """
    in_range = creds.where(F.col("ultima_sesion").between(instant_literal(lo), instant_literal(hi)))
    spellings = in_range.groupBy("estado").agg(
        F.count(F.lit(1)).alias("total"), F.count("estado").alias("_named")
    )
    merged = group_spellings(spellings, [], "estado", ["total", "_named"])
    return merged.where(F.col("_named") > F.lit(more_than)).select("estado", F.col("total").cast("long"))


def logins_by_day_and_state(creds: DataFrame) -> DataFrame:
    """Daily counts of last logins per credential state over the whole table."""
    logged = creds.where(F.col("ultima_sesion").isNotNull())
    spellings = logged.groupBy(utc_day(F.col("ultima_sesion")).alias("dia"), "estado").agg(
        F.count(F.lit(1)).alias("total")
    )
    merged = group_spellings(spellings, ["dia"], "estado", ["total"])
    return merged.select("dia", "estado", F.col("total").cast("long"))


def surname_frequencies(users: DataFrame) -> DataFrame:
    """Distinct users per surname group, comparing surnames ignoring case and accents."""
    # A user has one surname (repeated rows are copies), so distinct ids per
    # spelling add up to distinct ids per collated group.
    spellings = users.groupBy("apellido").agg(F.countDistinct("id_usuario").alias("usuarios"))
    merged = group_spellings(spellings, [], "apellido", ["usuarios"])
    return merged.select("apellido", F.col("usuarios").cast("long"))


def approx_distinct_usernames(users: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct usernames ignoring case and accents, and the exact row count.

    Spark's hashes ignore collations, so the sketch hashes a folded spelling
    (built-in expressions) that is equal for values the collation equates. No
    shuffle: each task keeps one sketch and the final merge combines them.
    """
    return users.agg(
        F.approx_count_distinct(fold("username"), rsd).cast("double").alias("distinct_usernames"),
        F.count(F.lit(1)).alias("rows"),
    )


def exact_distinct_usernames(users: DataFrame) -> DataFrame:
    """Exact count of collated distinct usernames (the sketch's yardstick)."""
    return users.select(ci("username").alias("k")).where(F.col("k").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("distinct_usernames")
    )

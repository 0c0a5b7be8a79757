"""Sign-ups registered one by one, against a plain loop, and the lasting index of unique values."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from acctlake.operators.registration import accept_in_order
from acctlake.plans import loads
from acctlake.schema import USUARIO
from acctlake.sources.key_index import KeyIndex
from acctlake.sources.tables import read_input


def test_rows_are_accepted_as_if_they_came_one_by_one(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([None, *"abcdefghijkl"]), rng.choice([None, *"mnopqrstuvwx"])) for i in range(60)]
    rows += [(100 + i, f"chain{i // 2}", f"link{(i + 1) // 2}") for i in range(9)]
    held, expected = (set(), set()), []
    for seq, a, b in rows:
        if a not in held[0] and b not in held[1]:
            expected.append(seq)
            held[0].update({a} - {None})
            held[1].update({b} - {None})
    table = spark.createDataFrame(rows, "seq long, a string, b string")
    assert sorted(row.seq for row in accept_in_order(table, "seq", ["a", "b"]).collect()) == expected


def plain_registration(spark, folder):
    """The same by a loop over the sign-ups, with equality decided by the collation."""
    users = read_input(spark, folder, "usuario")
    signups = loads.apply_defaults(spark, folder)
    values = [df.select(F.explode(F.array("username", "email")).alias("v")) for df in (users, signups)]
    words = values[0].union(values[1]).where("v IS NOT NULL").distinct()
    classes = words.groupBy(F.collate("v", "UNICODE_CI_AI")).agg(F.collect_list("v").alias("all")).collect()
    same = {word: i for i, group in enumerate(classes) for word in group["all"]}
    held = {c: {same[row[0]] for row in users.select(c).where(f"{c} IS NOT NULL").distinct().collect()} for c in USUARIO.unique}
    last, result = users.agg(F.max("id_usuario")).first()[0] or 0, []
    for row in sorted(signups.collect(), key=lambda row: row.seq):
        broken = [f"not_null_{c}" for c in ("apellido", "email") if row[c] is None]
        broken += [f"length_{c}" for c in ("username", "nombre", "apellido", "email") if len(row[c] or "") > USUARIO.limits[c]]
        broken += ["check_estado"] if row.estado.lower() not in ("activo", "inactivo") else []
        broken += [f"unique_{c}" for c in USUARIO.unique if row[c] is not None and same[row[c]] in held[c]]
        if not broken:
            last += 1
            for c in USUARIO.unique:
                held[c].add(same[row[c]])
        result.append((row.seq, row.username, sorted(broken), None if broken else last))
    return result


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_registration_matches_a_plain_loop(spark, sf0001, odd, workdir, name):
    folder = odd if name == "odd" else sf0001
    found = loads.register_signups(spark, folder, workdir)
    expected = plain_registration(spark, folder)
    assert sorted((row.seq, row.username, row.violations, row.id_usuario) for row in found.collect()) == expected
    accepted = sum(row[3] is not None for row in expected)
    assert accepted > 10
    users = read_input(spark, workdir, "usuario").count()
    assert users == read_input(spark, folder, "usuario").count() + accepted
    # A second run over its own result accepts nothing.
    again = loads.register_signups(spark, folder, workdir)
    assert again.where("id_usuario IS NOT NULL").count() == 0
    assert read_input(spark, workdir, "usuario").count() == users


def test_index_is_joined_where_it_lies(spark, sf0001, workdir):
    users = read_input(spark, sf0001, "usuario")
    half = users.where("id_usuario < 200")
    KeyIndex(spark, f"{workdir}/index", USUARIO, 4).extend(half)
    index = KeyIndex(spark, f"{workdir}/index", USUARIO, 4)
    index.extend(users)
    asked = users.select(F.lit("username").alias("columna"), F.upper("username").alias("valor"))
    assert index.taken(asked).count() == asked.count()
    assert index.taken(asked.withColumn("columna", F.lit("email"))).count() == 0
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = index.taken(asked)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 1 and "SelectedBucketsCount: 4 out of 4" in plan

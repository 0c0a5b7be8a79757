"""Small hand-built cases for the operators whose rules are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctlake.functions.collation import ci_equals
from acctlake.operators import aggregates, changelog, constraints, ids, rules, updates
from acctlake.schema import CREDENCIAL, USUARIO
from acctlake.sources import generate
from acctlake.sources.tables import SchemaMismatch, read_table, write_table

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def nullable(schema: T.StructType) -> T.StructType:
    """The declared schema with every column nullable, so test rows can hold faults."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def users(spark, rows):
    """Users (id, username, apellido, estado, activo); other columns filled in."""
    full = [
        (i, False, u, "N", a, f"{u}@x.test" if u else None, T0, act, e) for i, u, a, e, act in rows
    ]
    return spark.createDataFrame(full, nullable(USUARIO.schema))


def creds(spark, rows):
    """Credentials (id_credencial, usuario_id, estado); other columns filled in."""
    full = [(c, False, u, e, None, "H" * 64, None, None, False) for c, u, e in rows]
    return spark.createDataFrame(full, nullable(CREDENCIAL.schema))


def test_collation_ignores_case_and_accents_but_not_spaces(spark):
    df = spark.createDataFrame([("Peña",), ("PENA",), ("pena ",), ("Straße",), ("Søren",), ("é",)], "v string")
    got = {r.v: r.m for r in df.select("v", ci_equals("v", "pena").alias("m")).collect()}
    assert got["Peña"] and got["PENA"] and not got["pena "]
    assert df.where(ci_equals("v", "strasse")).count() == 1
    assert df.where(ci_equals("v", "soren")).count() == 1
    assert df.where(ci_equals("v", "é")).count() == 1


def test_domain_groups_show_smallest_spelling_and_keep_null(spark):
    u = users(spark, [(1, "a", "X", "ACTIVO", True), (2, "b", "X", "activo", True), (3, "c", "X", None, False),
                      (4, "d", "X", "Áctivo", True), (5, "e", "X", " ACTIVO", True)])
    c = creds(spark, [(1, 1, "INACTIVO")])
    got = {r.value for r in aggregates.domain_values(u, c).collect() if r.column_name == "usuario.estado"}
    assert got == {"ACTIVO", None, " ACTIVO"}


def test_illegal_activation_needs_both_states(spark):
    u = users(spark, [(1, "a", "X", "inactivo", True), (2, "b", "X", None, True), (3, "c", "X", "ACTIVO", True)])
    c = creds(spark, [(10, 1, "Activo"), (11, 2, "ACTIVO"), (12, 3, "ACTIVO"), (13, 9, "ACTIVO"), (14, 1, "INACTIVO")])
    assert [r.id_credencial for r in rules.illegal_activations(c, u).collect()] == [10]
    repaired = rules.repair_credential_states(c, u)
    assert rules.illegal_activations(repaired, u).count() == 0
    assert sorted(map(tuple, rules.repair_credential_states(repaired, u).collect())) == sorted(
        map(tuple, repaired.collect())
    )


def test_inactive_then_active_leaves_credentials_inactive(spark):
    u = users(spark, [(1, "a", "X", "ACTIVO", True), (2, "b", "X", "INACTIVO", True), (3, "c", "X", None, True)])
    c = creds(spark, [(10, 1, "ACTIVO"), (20, 2, "ACTIVO"), (21, 2, "inactivo"), (30, 3, "ACTIVO")])
    req = spark.createDataFrame(
        [(1, 1, "INACTIVO", T0), (2, 1, "activo", T0), (3, 2, "ACTIVO", T0), (4, 2, "INACTIVO", T0),
         (5, 3, "ACTIVO", T0), (6, 3, "BLOQUEADO", T0), (6, 3, "BLOQUEADO", T0), (7, 9, "INACTIVO", T0)],
        "seq long, id_usuario long, estado string, recibido timestamp_ntz",
    )
    summary, new_users, new_creds = updates.apply_state_requests(u, c, req)
    got = {r.id_usuario: (r.estado, r.credenciales_inactivadas) for r in summary.collect()}
    assert got == {1: ("ACTIVO", 1), 2: ("INACTIVO", 1), 3: ("ACTIVO", 0)}
    states = {r.id_credencial: r.estado for r in new_creds.collect()}
    assert states == {10: "INACTIVO", 20: "INACTIVO", 21: "INACTIVO", 30: "ACTIVO"}
    assert {r.id_usuario: r.estado for r in new_users.collect()} == {1: "ACTIVO", 2: "INACTIVO", 3: "ACTIVO"}


def test_password_request_keeps_null_salt_and_sql_text(spark):
    u = users(spark, [(1, "a", "X", "ACTIVO", True), (2, "b", "X", "INACTIVO", True)])
    c = creds(spark, [(10, 1, "ACTIVO"), (20, 2, "ACTIVO"), (21, 2, "INACTIVO")])
    # Made-up request text that looks like SQL; it must be stored as plain data.
    req = spark.createDataFrame(
        [(1, 1, "old", "s", T0), (2, 1, "x'); DROP TABLE usuario; --", None, T0), (3, 2, "new", "t", T0)],
        "seq long, usuario_id long, hash_password string, salt string, recibido timestamp_ntz",
    )
    new, rejected = updates.apply_password_requests(c, u, req, T0)
    rows = {r.id_credencial: r for r in new.collect()}
    assert rows[10].hash_password == "x'); DROP TABLE usuario; --" and rows[10].salt is None
    assert rows[10].ultimo_cambio == T0 and rows[10].requiere_reset is False
    assert rows[20].hash_password == "H" * 64
    assert rows[21].hash_password == "new"
    assert {r.seq for r in rejected.collect()} == {3}


def test_attempt_log_counts_repeated_attempts_once(spark):
    att = spark.createDataFrame(
        [(5, 1, 1, True), (5, 1, 1, True), (5, 1, 3, True), (5, 1, 2, True), (6, 2, 1, True), (6, 2, 2, False)],
        "request_id long, id_usuario long, attempt int, failed boolean",
    )
    rows = sorted((r.request_id, r.nivel, r.intentos, r.mensaje_error) for r in updates.attempt_log(att).collect())
    assert rows == [
        (5, "ERROR", 3, "FALLO DEFINITIVO: No se pudo cambiar activo de usuario 1 tras 3 intentos"),
        (5, "WARN", 1, "Deadlock al cambiar activo. Intento 1"),
        (5, "WARN", 2, "Deadlock al cambiar activo. Intento 2"),
        (5, "WARN", 3, "Deadlock al cambiar activo. Intento 3"),
        (6, "WARN", 1, "Deadlock al cambiar activo. Intento 1"),
    ]


def test_ids_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("seq"))
    a = ids.assign_ids(rows.repartition(3), 100, "id_usuario", "seq")
    b = ids.assign_ids(rows.repartition(11).orderBy(F.rand(1)), 100, "id_usuario", "seq")
    got_a = {r.seq: r.id_usuario for r in a.collect()}
    assert got_a == {r.seq: r.id_usuario for r in b.collect()}
    assert sorted(got_a.values()) == list(range(101, 5101))
    ordered = sorted(got_a.items())
    assert all(i1 < i2 for (_, i1), (_, i2) in zip(ordered, ordered[1:]))


def test_change_log_last_write_per_column_and_snapshot_laws(spark):
    base = users(spark, [(1, "a", "X", "ACTIVO", True), (2, "b", "X", "ACTIVO", True)])
    log = spark.createDataFrame(
        [
            (1, 10, 1, 1, ["nombre"], "uno", None),
            (1, 10, 2, 1, ["activo"], None, False),
            (2, 5, 1, 1, ["nombre", "activo"], "cero", None),
            (3, None, 1, 1, ["nombre"], "nunca", None),
            (4, 20, 1, 1, ["nombre"], None, None),
            (4, 20, 1, 1, ["nombre"], None, None),
            (5, 30, 1, 2, [], "vacio", None),
            (6, 40, 1, 9, ["nombre"], "desconocido", None),
        ],
        "txn_id long, commit_seq long, stmt_seq int, id_usuario long, set_cols array<string>, nombre string, activo boolean",
    )
    net = {r.id_usuario: (r.nombre, r.activo) for r in changelog.apply_committed(base, log).collect()}
    assert net == {1: (None, False)}
    snap = {r.id_usuario: (r.nombre, r.activo) for r in changelog.snapshot_as_of(base, log, 10).collect()}
    assert snap == {1: ("uno", False), 2: ("N", True)}
    early = {r.id_usuario: (r.nombre, r.activo) for r in changelog.snapshot_as_of(base, log, 1).collect()}
    assert early == {1: ("N", True), 2: ("N", True)}
    reads = spark.createDataFrame([(1, 1, 4), (2, 1, 7), (3, 1, 15), (4, 1, 99), (5, 9, 99)],
                                  "read_id long, id_usuario long, position long")
    seen = {r.read_id: (r.nombre, r.activo) for r in changelog.read_committed(base, log, reads, buckets=4).collect()}
    assert seen == {1: ("N", True), 2: ("cero", None), 3: ("uno", False), 4: (None, False)}


def test_unique_violations_list_every_member(spark):
    u = users(spark, [(1, "Ana", "X", "ACTIVO", True), (2, "ána", "X", "ACTIVO", True), (2, "ána", "X", "ACTIVO", True),
                      (3, "ana ", "X", "ACTIVO", True), (4, None, "X", "ACTIVO", True), (5, None, "X", "ACTIVO", True)])
    got = sorted((r.row_key, r.value) for r in constraints.unique_violations(u, USUARIO).collect()
                 if r.constraint_name == "unique_username")
    assert got == [(1, "Ana"), (2, "ána")]


def test_generated_users_follow_the_rules(spark):
    stored = users(spark, [(1, "ANA.GOMEZ.1", "X", "ACTIVO", True)])
    got = {r.id_usuario: r for r in generate.generate_users(spark, stored, 21).collect()}
    assert 1 not in got
    seven = got[7]
    assert (seven.username, seven.activo, seven.estado) == ("elena.sánchez.7", True, "INACTIVO")
    assert seven.fecha_registro == dt.datetime(2025, 10, 15, 12, 0, 0)
    assert got[21].nombre == "Ana" and got[21].apellido == "Gómez" and got[21].email == "ana.gómez.21@example.com"
    assert got[5].activo is False


def test_generated_credential_of_user_one(spark):
    u = users(spark, [(1, "a", "X", "ACTIVO", True)])
    c = generate.generate_credentials(u, creds(spark, []).limit(0)).collect()[0]
    assert c.hash_password.startswith("457E10F8") and c.hash_password.endswith("CB4E15")
    assert c.salt == "73A035A1E681B59045F9242E55BC2839"
    assert c.ultima_sesion.replace(tzinfo=None) == dt.datetime(2025, 10, 21, 0, 0, 1)
    assert c.id_credencial == 1 and c.estado == "ACTIVO"


def test_write_table_refuses_other_columns_and_read_refuses_other_types(spark, workdir):
    u = users(spark, [(1, "a", "X", "ACTIVO", True)])
    with pytest.raises(SchemaMismatch):
        write_table(u.drop("email"), f"{workdir}/u1.parquet", USUARIO)
    with pytest.raises(SchemaMismatch):
        write_table(u.withColumn("extra", F.lit(1)), f"{workdir}/u2.parquet", USUARIO)
    u.withColumn("activo", F.lit("yes")).write.parquet(f"{workdir}/u3.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{workdir}/u3.parquet", USUARIO)
    path = f"{workdir}/u4.parquet"
    write_table(u, path, USUARIO, "create")
    with pytest.raises(Exception):
        write_table(u, path, USUARIO, "create")
    write_table(u, path, USUARIO, "append")
    assert read_table(spark, path, USUARIO).count() == 2


def test_distinct_username_estimate_within_two_percent(spark, sf001):
    from acctlake.sources.tables import read_input

    u = read_input(spark, sf001, "usuario")
    exact = aggregates.exact_distinct_usernames(u).first()[0]
    row = aggregates.approx_distinct_usernames(u).first()
    assert abs(row.distinct_usernames - exact) <= 0.02 * exact
    assert row.rows == u.count()


def test_distinct_username_estimate_folds_case_and_accents(spark):
    u = users(spark, [(i, name, "X", "ACTIVO", True) for i, name in
                      enumerate(["José", "jose", "JOSÉ", "Straße", "strasse", "Søren", "soren", "ana "], start=1)])
    assert aggregates.approx_distinct_usernames(u).first().distinct_usernames == 4


def test_assign_cyclic_and_union_all(spark):
    from acctlake.operators.joins import union_all

    numbers = generate.number_series(spark, 45)
    named = generate.assign_cyclic(numbers, generate.name_dictionary(spark, generate.FIRST_NAMES), "n", "nombre")
    got = {r.n: r.nombre for r in named.collect()}
    assert got[1] == "Ana" and got[21] == "Ana" and got[20] == "Gabriel" and got[42] == "Juan"
    a = spark.createDataFrame([(1, "x")], "a long, b string")
    b = spark.createDataFrame([(1, "x"), (2, "y")], "c long, d string")
    both = union_all(a, b)
    assert both.columns == ["a", "b"] and both.count() == 3


def test_insert_rows_is_all_or_nothing(spark, workdir):
    from acctlake.operators.constraints import ConstraintViolation
    from acctlake.plans.loads import insert_rows

    db = f"{workdir}/db"
    write_table(users(spark, [(1, "ana", "X", "ACTIVO", True)]), f"{db}/usuario.parquet", USUARIO, "create")
    good = spark.createDataFrame([(1, "luis", "N", "L", "luis@x.test")],
                                 "seq long, username string, nombre string, apellido string, email string")
    added = insert_rows(spark, db, good, USUARIO, T0, order_by="seq").collect()
    assert [(r.id_usuario, r.activo, r.estado, r.eliminado) for r in added] == [(2, True, "ACTIVO", False)]
    # Made-up batch: the second row repeats a stored username in other case and accents.
    bad = spark.createDataFrame([(2, "sol", "S", "R", "sol@x.test"), (3, "ÁNA", "A", "B", "a2@x.test")],
                                "seq long, username string, nombre string, apellido string, email string")
    with pytest.raises(ConstraintViolation):
        insert_rows(spark, db, bad, USUARIO, T0, order_by="seq")
    assert read_table(spark, f"{db}/usuario.parquet", USUARIO).count() == 2

"""Histories worked out in ranges, groups of duplicate accounts, and jobs that publish several tables at once."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from acctlake import session
from acctlake.operators import changelog
from acctlake.operators.changelog import lock_order_conflicts
from acctlake.operators.duplicates import duplicate_account_groups
from acctlake.operators.ranges import add_numbers, add_previous, range_width
from acctlake.plans import maintenance, quality
from acctlake.sources.tables import read_input


@pytest.mark.parametrize("width", [1, 3, 100])
def test_ranges_do_not_change_a_history(spark, width):
    values = [None, "a", None, None, "b", "b", None, "c", None]
    rows = spark.createDataFrame([(k, p * k, v) for k in (1, 2) for p, v in enumerate(values)], "k int, p long, v string")
    found = add_numbers(add_previous(rows, "k", "p", width, ["v"]), "k", "p", width)
    previous = [None, None, "a", "a", "a", "b", "b", "b", "c"]
    for k in (1, 2):
        got = found.where(F.col("k") == k).orderBy("p").select("previous_v", "nth", "next_position").collect()
        follows = [k * p for p in range(1, len(values))] + [None]
        assert [tuple(r) for r in got] == list(zip(previous, range(1, len(values) + 1), follows))


def test_rows_without_a_position_come_first(spark):
    rows = spark.createDataFrame([(1, None), (1, -5), (1, 7)], "k int, p long")
    found = add_numbers(rows, "k", "p", 2).orderBy("nth").select("p", "next_position").collect()
    assert [tuple(r) for r in found] == [(None, -5), (-5, 7), (7, None)]
    assert range_width(rows.where("p > 9"), "p") == 1


def test_duplicate_accounts_are_followed_through_chains(spark):
    users = spark.createDataFrame(
        [
            (1, "Ana", "a@x"), (2, "ana", "b@x"), (3, "eva", "B@x"), (4, "Éva", "d@x"), (5, "leo", "D@X"),
            (6, "leo ", "f@x"), (7, "", "g@x"), (8, "", "h@x"), (8, "", "h@x"), (9, "nguyễn", "i@x"), (10, "NGUYEN", "j@x"),
        ],
        "id_usuario long, username string, email string",
    )
    found = {r.id_usuario: (r.keep_id, r.usuarios) for r in duplicate_account_groups(users).collect()}
    assert found == {**dict.fromkeys(range(1, 6), (1, 5)), 7: (7, 2), 8: (7, 2), 9: (9, 2), 10: (9, 2)}
    assert duplicate_account_groups(users.limit(0)).count() == 0


def test_lock_order_counts_the_first_write_of_each_user(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "id_usuario long")
    changes = spark.createDataFrame(
        [
            (10, 1, 1, ["activo"]), (10, 2, 2, ["activo"]), (10, 3, 1, ["nombre"]), (11, 1, 2, ["activo"]),
            (11, 2, 1, ["activo"]), (11, 2, 1, ["activo"]), (12, 1, 3, []), (12, 2, 1, ["activo"]), (12, 3, 3, ["activo"]),
            (13, 1, 9, ["activo"]), (13, 2, 1, ["activo"]),
        ],
        "txn_id long, stmt_seq int, id_usuario long, set_cols array<string>",
    )
    assert [tuple(r) for r in lock_order_conflicts(users, changes).collect()] == [(1, 2, 1, 1)]


def test_nightly_update_publishes_everything_at_once(spark, sf0001, workdir, monkeypatch):
    out = f"{workdir}/night"
    with monkeypatch.context() as stopped:
        stopped.setattr(maintenance, "publish", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            maintenance.nightly_account_update(spark, sf0001, out)
    assert not os.path.exists(out)
    remaining = maintenance.nightly_account_update(spark, sf0001, out)
    assert remaining.count() == read_input(spark, out, "credencial_acceso").count()
    gone = read_input(spark, sf0001, "bajas")
    assert read_input(spark, out, "usuario").join(gone, "id_usuario", "left_semi").count() == 0
    log = read_input(spark, out, "log_errores")
    added = maintenance.attempt_log(spark, sf0001).count()
    assert log.count() == read_input(spark, sf0001, "log_errores").count() + added == log.select("id_log").distinct().count()
    for rejected in ("solicitud_estado_rechazada", "solicitud_password_rechazada"):
        assert "motivo" in spark.read.parquet(f"{out}/{rejected}.parquet").columns


def test_rebuilt_accounts_are_valid_and_stay_as_they_are(spark, odd, workdir):
    first = quality.rebuild_valid_accounts(spark, odd, f"{workdir}/one")
    assert quality.validate_accounts(spark, f"{workdir}/one").count() == 0
    assert quality.illegal_activations(spark, f"{workdir}/one").count() == 0
    again = quality.rebuild_valid_accounts(spark, f"{workdir}/one", f"{workdir}/two")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
    kept = read_input(spark, f"{workdir}/one", "credencial_acceso").count()
    aside = spark.read.parquet(f"{workdir}/one/credencial_cuarentena.parquet")
    assert kept + aside.count() == read_input(spark, odd, "credencial_acceso").count()
    assert aside.where(F.size("violations") == 0).count() == 0


@pytest.fixture
def busy_log(spark, monkeypatch):
    """A log of 400 statements, most of them for one user, and partitions of at most 10 rows."""
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
    return spark.range(400).selectExpr(
        "id div 2 AS txn_id", "id div 2 AS commit_seq", "cast(id % 2 AS int) AS stmt_seq", "if(id % 4 = 0, id, 1) AS id_usuario",
        "array('nombre') AS set_cols", "cast(id AS string) AS nombre", "true AS activo",
    )


def partitions_by(df, *columns):
    """Partition counts of the shuffles of ``df`` by exactly these columns."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(rf"hashpartitioning\({', '.join(rf'{c}#\d+L?' for c in columns)}, (\d+)\)", plan)]


def test_reads_are_looked_up_in_partitions_of_bounded_size(spark, busy_log):
    users = spark.range(400).selectExpr("id AS id_usuario", "'stored' AS nombre", "true AS activo")
    reads = spark.range(5).selectExpr("id AS read_id", "1L AS id_usuario", "40 * id AS position")
    seen = changelog.read_committed(users, busy_log, reads)
    assert min(partitions_by(seen, "id_usuario", "b")) >= 40
    assert {row.read_id: row.nombre for row in seen.collect()} == {i: str(80 * i + 1) for i in range(5)}


def test_locks_are_dealt_out_by_transaction_and_not_by_user(spark, busy_log):
    users = spark.range(400).selectExpr("id AS id_usuario")
    found = lock_order_conflicts(users, busy_log)
    assert min(partitions_by(found, "txn_id")) >= 40
    assert not partitions_by(found, "id_usuario")
    assert found.count() == 0

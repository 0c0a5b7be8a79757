"""Saved states and the compacted log answer every read of the past as a full replay does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from acctlake.operators import changelog
from acctlake.plans import history
from acctlake.sources.tables import read_input
from tests.conftest import assert_same_rows

LOG = "txn_id long, commit_seq long, stmt_seq int, id_usuario long, set_cols array<string>, nombre string, activo boolean"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_saved_states_and_compacted_log_match_their_sql(spark, sf0001, odd, name):
    folder = odd if name == "odd" else sf0001
    assert_same_rows(history.save_user_states(spark, folder), folder, history.SAVE_USER_STATES_SQL)
    assert_same_rows(history.compact_change_log(spark, folder), folder, history.COMPACT_CHANGE_LOG_SQL)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A few users with 23 commits, written as tables."""
    folder = str(tmp_path_factory.mktemp("log"))
    users = [(i, False, f"u{i}", f"n{i}", "a", f"{i}@x", None, i % 2 == 0, "ACTIVO") for i in range(1, 6)]
    schema = "id_usuario long, eliminado boolean, username string, nombre string, apellido string, email string, fecha_registro timestamp_ntz, activo boolean, estado string"
    spark.createDataFrame([*users, users[0]], schema).write.parquet(f"{folder}/usuario.parquet")
    log = []
    for commit in range(10, 33):
        columns = [["nombre"], ["activo"], ["nombre", "activo"], []][commit % 4]
        name = None if commit % 5 == 0 or "nombre" not in columns else f"c{commit}"
        log.append((commit * 7, commit, 1, commit % 6 + 1, columns, name, commit % 3 == 0 if "activo" in columns else None))
    log += [(1, None, 1, 2, ["nombre"], "never", None), log[3]]
    spark.createDataFrame(log, LOG).write.parquet(f"{folder}/cambios.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.select("id_usuario", "nombre", "activo").collect()), key=str)


def test_every_past_point_is_read_from_the_nearest_saved_state(spark, small, workdir):
    saved = history.save_user_states(spark, small, workdir, points=4)
    assert [row.commit_seq for row in saved.orderBy("commit_seq").collect()] == [15, 21, 27, 32]
    for commit in range(9, 34):
        found = history.read_saved_state(spark, small, workdir, commit)
        assert rows(found) == rows(history.snapshot_as_of(spark, small, commit)), commit
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The scans read one saved state, and of the log only what came after it.
    assert "GreaterThan(commit_seq,32)" in plan and "PartitionFilters: [isnotnull(commit_seq" in plan


def test_compacted_log_keeps_every_later_state(spark, small):
    users, log = read_input(spark, small, "usuario"), read_input(spark, small, "cambios")
    short = changelog.compact_log(log, 20)
    assert short.count() < log.where("commit_seq IS NOT NULL").distinct().count()
    for commit in range(20, 34):
        assert rows(changelog.snapshot_as_of(users, short, commit)) == rows(changelog.snapshot_as_of(users, log, commit))
    again = changelog.compact_log(short, 20)
    assert sorted(map(str, again.collect())) == sorted(map(str, short.select(again.columns).collect()))


def test_states_of_an_empty_log(spark, small, workdir):
    read_input(spark, small, "cambios").where(F.lit(False)).write.parquet(f"{workdir}/cambios.parquet")
    read_input(spark, small, "usuario").write.parquet(f"{workdir}/usuario.parquet")
    assert history.save_user_states(spark, workdir, f"{workdir}/saved").count() == 0
    assert history.read_saved_state(spark, workdir, f"{workdir}/saved", 5).count() == 5

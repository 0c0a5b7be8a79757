"""Tables in ranges of ids: updates touch only the ranges they concern and match a full rewrite."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from acctlake.operators import cascade, updates
from acctlake.operators.constraints import ConstraintViolation
from acctlake.operators.differences import apply_changes, table_changes
from acctlake.plans import in_place, maintenance
from acctlake.schema import CREDENCIAL, USUARIO
from acctlake.sources import ranged
from acctlake.sources.ranged import read_ranged, update_ranges, write_ranged
from acctlake.sources.tables import read_input
from tests.conftest import assert_same_rows


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def files_of(path: str) -> dict[str, tuple]:
    """The data files of each range."""
    return {
        os.path.basename(part): tuple(sorted(glob.glob(f"{part}/*.parquet")))
        for part in glob.glob(f"{path}/*=*")
    }


@pytest.fixture()
def users(spark, sf0001):
    return read_input(spark, sf0001, "usuario")


def test_a_small_batch_rewrites_few_ranges(spark, sf0001, users, workdir):
    path, ids = f"{workdir}/users", sorted(row[0] for row in users.select("id_usuario").distinct().collect())
    write_ranged(users, path, USUARIO, width=-(-(ids[-1] - ids[0]) // 200))
    before = files_of(path)
    # Requests for users next to each other, as sign-ups of one day are.
    low, high = ids[len(ids) // 2], ids[len(ids) // 2 + 3]
    requests = spark.createDataFrame([(i, i, "INACTIVO") for i in range(low, high + 1)], "seq long, id_usuario long, estado string")

    def update(rows):
        return updates.update_by_key(rows, requests, "id_usuario", "seq", ["estado"])

    replaced = update_ranges(spark, path, USUARIO, requests.select("id_usuario"), update)
    after = files_of(path)
    changed = {name for name in before if before[name] != after[name]}
    assert replaced == len(changed) <= max(2, len(before) // 50)
    assert rows_of(read_ranged(spark, path, USUARIO)) == rows_of(update(users))
    assert update_ranges(spark, path, USUARIO, requests.select("id_usuario").where("false"), update) == 0


def test_ranges_that_lose_all_rows_are_empty(spark, users, workdir):
    path = f"{workdir}/users"
    write_ranged(users, path, USUARIO, width=50)
    gone = users.where("id_usuario BETWEEN 100 AND 249").select("id_usuario")
    assert gone.count() > 0
    update_ranges(spark, path, USUARIO, gone, lambda rows: rows.join(gone, "id_usuario", "left_anti"))
    assert rows_of(read_ranged(spark, path, USUARIO)) == rows_of(users.where("id_usuario NOT BETWEEN 100 AND 249"))


def test_changes_turn_the_old_version_into_the_new_one(spark, users):
    new = users.where("id_usuario % 10 <> 3").withColumns(
        {
            "estado": F.when(F.col("id_usuario") % 10 == 4, F.lower("estado")).otherwise(F.col("estado")),
            "activo": F.when(F.col("id_usuario") % 10 == 5, ~F.col("activo")).otherwise(F.col("activo")),
        }
    )
    changes = table_changes(users, new, USUARIO, "id_usuario")
    kinds = Counter((row.operation, tuple(row.changed_columns), row.row_id % 10) for row in changes.collect())
    assert set(kinds) == {("delete", (), 3), ("update", ("activo",), 5)}
    once = apply_changes(users, changes, USUARIO)
    upper = [F.upper("estado").alias("estado"), *[c for c in USUARIO.names if c != "estado"]]
    assert rows_of(once.select(upper)) == rows_of(new.select(upper))
    assert rows_of(apply_changes(once, changes, USUARIO)) == rows_of(once)
    assert table_changes(users, users, USUARIO, "id_usuario").count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_change_feed_updates_copies_of_both_tables(spark, sf0001, odd, workdir, name):
    folder = odd if name == "odd" else sf0001
    assert_same_rows(maintenance.account_change_feed(spark, folder, f"{workdir}/copy"), folder, maintenance.ACCOUNT_CHANGE_FEED_SQL)
    maintenance.nightly_account_update(spark, folder, f"{workdir}/new")
    for spec in (USUARIO, CREDENCIAL):
        copy = read_ranged(spark, f"{workdir}/copy/{spec.name}.parquet", spec)
        new = read_input(spark, f"{workdir}/new", spec.name)
        assert table_changes(copy, new, spec, spec.primary_key).count() == 0
        assert copy.count() == new.count()


def test_a_stopped_update_is_finished_by_the_next(spark, users, workdir, monkeypatch):
    path = f"{workdir}/users"
    write_ranged(users, path, USUARIO, width=60)
    ids = users.where("id_usuario % 50 = 0").select("id_usuario")
    expected_ids = {row[0] // 60 for row in ids.collect()}

    def stop(spark, path, staged, name, emptied):
        # As after a stop between removing a folder and putting the new one in its place.
        shutil.rmtree(f"{path}/{name}={min(expected_ids)}")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(ranged, "_replace_ranges", stop)
        with pytest.raises(KeyboardInterrupt):
            update_ranges(spark, path, USUARIO, ids, lambda rows: rows.withColumn("nombre", F.concat("nombre", F.lit("!"))))
    ranged.finish_update(spark, path)
    changed = F.floor(F.col("id_usuario") / 60).isin(expected_ids)
    names = F.when(changed, F.concat("nombre", F.lit("!"))).otherwise(F.col("nombre"))
    assert rows_of(read_ranged(spark, path, USUARIO)) == rows_of(users.withColumn("nombre", names))


def some(df, column):
    """The requests for users of a short stretch of ids."""
    return df.where(F.col(column).between(100, 130))


def test_each_job_replaces_few_ranges_and_matches_the_full_rewrite(spark, sf001, workdir):
    users, creds = (read_input(spark, sf001, spec.name) for spec in (USUARIO, CREDENCIAL))
    in_place.start_store(spark, sf001, workdir, width=40)
    ranges = len(files_of(f"{workdir}/usuario.parquet"))
    assert ranges > 50
    states, flags, attempts, passwords, gone = (
        read_input(spark, sf001, name) for name in ("solicitud_estado", "solicitud_activo", "intentos", "solicitud_password", "bajas")
    )
    states, flags, passwords, gone = some(states, "id_usuario"), some(flags, "id_usuario"), some(passwords, "usuario_id"), some(gone, "id_usuario")
    replaced = [
        in_place.change_states(spark, workdir, states),
        in_place.set_active_flags(spark, workdir, flags, attempts),
        in_place.change_passwords(spark, workdir, passwords),
        in_place.delete_users(spark, workdir, gone),
    ]
    assert max(replaced) <= 4
    _, users, creds = updates.apply_state_requests(users, creds, states)
    users = updates.apply_flag_requests(users, flags, attempts)
    creds, _ = updates.apply_password_requests(creds, users, passwords)
    _, users, creds = cascade.cascade_delete(users, creds, gone)
    for found, expected in zip(in_place.read_store(spark, workdir), (users, creds)):
        assert rows_of(found) == rows_of(expected)


def test_ids_change_in_place(spark, sf0001, workdir):
    in_place.start_store(spark, sf0001, workdir, width=40)
    users, creds = in_place.read_store(spark, workdir)
    ids = sorted(row[0] for row in users.select("id_usuario").distinct().collect())
    moves = spark.createDataFrame([(ids[3], ids[-1] + 500), (ids[9], ids[-1] + 1)], "old_id long, new_id long")
    expected = [rows_of(df) for df in cascade.apply_rekey(users, creds, cascade.rekey_plan(users, moves))]
    in_place.change_ids(spark, workdir, moves)
    assert [rows_of(df) for df in in_place.read_store(spark, workdir)] == expected
    chain = spark.createDataFrame([(ids[4], ids[5]), (ids[5], ids[-1] + 900)], "old_id long, new_id long")
    with pytest.raises(ConstraintViolation):
        in_place.change_ids(spark, workdir, chain)

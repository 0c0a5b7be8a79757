"""Account updates that rewrite only the parts of the stored tables that they concern.

A store is a folder with the users and credentials in ranges of user ids (see
:mod:`acctlake.sources.ranged`). Each job applies a table of requests by the same
rules as its counterpart in :mod:`acctlake.plans.maintenance`, but replaces only
the ranges of the users that the requests name. Jobs that change both tables
write the credentials first: what is to happen to them depends on the users as
they were, so a job that stopped in between can simply be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.functions.expressions import DEFAULT_AS_OF
from acctlake.operators import cascade, updates
from acctlake.operators.constraints import ConstraintViolation
from acctlake.plans.maintenance import credentials_with_owners
from acctlake.schema import CREDENCIAL, USUARIO
from acctlake.session import scratch_dir, stage
from acctlake.sources.ranged import read_ranged, update_ranges, write_ranged
from acctlake.sources.tables import read_input, table_path


def start_store(spark: SparkSession, folder: str, store: str, width: int | None = None) -> None:
    """Copy the users and credentials of ``folder`` to a new store, in ranges of ``width`` user ids."""
    write_ranged(read_input(spark, folder, USUARIO.name), table_path(store, USUARIO.name), USUARIO, "id_usuario", width)
    write_ranged(read_input(spark, folder, CREDENCIAL.name), table_path(store, CREDENCIAL.name), CREDENCIAL, "usuario_id", width)


def read_store(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """The users and credentials of a store."""
    return tuple(read_ranged(spark, table_path(store, spec.name), spec) for spec in (USUARIO, CREDENCIAL))


def _update_users(spark: SparkSession, store: str, ids: DataFrame, update) -> int:
    return update_ranges(spark, table_path(store, USUARIO.name), USUARIO, ids, update)


def _update_credentials(spark: SparkSession, store: str, ids: DataFrame, update) -> int:
    return update_ranges(spark, table_path(store, CREDENCIAL.name), CREDENCIAL, ids, update)


def change_states(spark: SparkSession, store: str, requests: DataFrame) -> int:
    """Apply state requests and deactivate the credentials of users who became INACTIVO."""
    users, _ = read_store(spark, store)
    transitions = stage(updates.state_transitions(requests, users), "state-transitions")
    deactivated = transitions.where("desactiva").select("id_usuario")
    replaced = _update_credentials(
        spark, store, deactivated, lambda rows: updates.apply_state_transitions(users, rows, transitions)[2]
    )
    return replaced + _update_users(
        spark, store, transitions.select("id_usuario"), lambda rows: updates.apply_final_states(rows, transitions)
    )


def set_active_flags(spark: SparkSession, store: str, requests: DataFrame, attempts: DataFrame) -> int:
    """Apply flag requests whose attempts did not run out."""
    return _update_users(
        spark, store, requests.select("id_usuario"), lambda rows: updates.apply_flag_requests(rows, requests, attempts)
    )


def change_passwords(spark: SparkSession, store: str, requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> int:
    """Apply password requests under the state rule."""
    users, _ = read_store(spark, store)
    winners = updates.password_winners(requests)
    return _update_credentials(
        spark, store, requests.select("usuario_id"), lambda rows: updates.apply_password_winners(rows, users, winners, as_of)
    )


def delete_users(spark: SparkSession, store: str, requests: DataFrame) -> int:
    """Delete users and, by cascade, their credentials."""
    ids = requests.select("id_usuario").distinct()
    gone = ids.select(F.col("id_usuario").alias("usuario_id"))
    replaced = _update_credentials(spark, store, gone, lambda rows: rows.join(gone, "usuario_id", "left_anti"))
    return replaced + _update_users(spark, store, ids, lambda rows: rows.join(ids, "id_usuario", "left_anti"))


def change_ids(spark: SparkSession, store: str, mapping: DataFrame) -> DataFrame:
    """Give users new ids and carry them to their credentials, only if every id stays unique; returns the plan.

    An id that one user leaves and another takes is refused here, as a second
    run after a stop would move the other one on;
    :func:`acctlake.plans.maintenance.cascade_rekey` writes new tables for that.
    """
    users, creds = read_store(spark, store)
    plan = stage(cascade.rekey_plan(users, mapping), "id-plan")
    moved = plan.where("old_id <> new_id")
    if moved.join(moved.select(F.col("old_id").alias("new_id")), "new_id", "left_semi").take(1):
        raise ConstraintViolation("an id would pass from one user to another")
    if moved.take(1) and not plan.where("duplicate").take(1):
        ids = moved.select(F.explode(F.array("old_id", "new_id")).alias("id"))
        _update_credentials(spark, store, ids, lambda rows: cascade.apply_rekey(users, rows, plan)[1])
        _update_users(spark, store, ids, lambda rows: cascade.apply_rekey(rows, creds, plan)[0])
    return plan


def nightly_update_in_place(
    spark: SparkSession, folder: str, store: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Apply the day's state, flag and password requests and deletions to a store, range by range.

    Without ``store``, a new one is started from the tables of ``folder``, which
    also has the requests. Returns the remaining credentials with the flag and
    state of their users.
    """
    if store is None:
        store = scratch_dir(spark, "account-store")
        start_store(spark, folder, store)
    change_states(spark, store, read_input(spark, folder, "solicitud_estado"))
    set_active_flags(spark, store, read_input(spark, folder, "solicitud_activo"), read_input(spark, folder, "intentos"))
    change_passwords(spark, store, read_input(spark, folder, "solicitud_password"), as_of)
    delete_users(spark, store, read_input(spark, folder, "bajas"))
    return credentials_with_owners(*read_store(spark, store))

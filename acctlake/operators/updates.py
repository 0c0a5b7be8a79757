"""Set-based bulk updates from tables of requests.

The procedures of the account database change one row per call. Here each is
one job over a whole table of requests: the winning request per key is found
with ``max_by`` (a hash aggregation with map-side partial results, so a busy
key that receives a large share of all requests is combined inside each task
before the shuffle), then joined once to the target. A matched marker, not
``coalesce``, separates "set to NULL" from "not requested".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlake.functions.collation import ci_equals, is_state, same_ci
from acctlake.functions.expressions import DEFAULT_AS_OF, as_of_literal
from acctlake.operators.ids import assign_ids, max_id
from acctlake.operators.joins import distinct_by_key
from acctlake.operators.ranges import add_numbers, add_previous, range_width
from acctlake.operators.rules import mark_inactive_owner
from acctlake.schema import CREDENCIAL, LOG_ERRORES, STATE_ACTIVE, STATE_INACTIVE, USUARIO

RETRY_PROCEDURE = "p_actualizar_estado_activo_usuario"
# Values the retrying flag procedure writes to the error log: deadlock error
# code and SQLSTATE, the warning text (followed by the attempt number) and the
# final error text (around the user id).
DEADLOCK_CODE = 1213
DEADLOCK_STATE = "40001"
WARN_MESSAGE = "Deadlock al cambiar activo. Intento "
ERROR_MESSAGE_START = "FALLO DEFINITIVO: No se pudo cambiar activo de usuario "
ERROR_MESSAGE_END = " tras 3 intentos"
MAX_ATTEMPTS = 3


def latest_per_key(changes: DataFrame, key: str, order_by: str, value_cols: list[str], out_key: str | None = None) -> DataFrame:
    """One row per key: the values of its request with the largest ``order_by``, as struct ``_new``.

    Requests delivered twice carry the same order value and the same content,
    so they need no separate de-duplication.
    """
    out_key = out_key or key
    return changes.groupBy(F.col(key).alias(out_key)).agg(
        F.max_by(F.struct(*value_cols, F.col(order_by).alias("_order")), F.col(order_by)).alias("_new")
    )


def apply_latest(target: DataFrame, latest: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Replace ``columns`` of matched target rows with the winning values, verbatim even if NULL."""
    joined = target.join(latest, key, "left")
    matched = F.col("_new").isNotNull()
    return joined.withColumns(
        {c: F.when(matched, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in columns}
    ).drop("_new")


def update_by_key(target: DataFrame, changes: DataFrame, key: str, order_by: str, columns: list[str]) -> DataFrame:
    """Keyed bulk update: the latest request per key wins, unknown keys do nothing, row count kept."""
    latest = latest_per_key(changes, key, order_by, columns)
    return apply_latest(target, latest, key, columns).select(*target.columns)


def password_winners(requests: DataFrame) -> DataFrame:
    """Per ``usuario_id`` the request with the largest ``seq``."""
    return latest_per_key(requests, "usuario_id", "seq", ["hash_password", "salt"])


def _credentials_with_winner(creds: DataFrame, users: DataFrame, winners: DataFrame) -> DataFrame:
    marked = mark_inactive_owner(creds, users)
    with_req = marked.join(winners, "usuario_id", "left")
    blocked = is_state("estado", STATE_ACTIVE) & F.col("_owner_inactive")
    return with_req.withColumn("_applies", F.col("_new").isNotNull() & ~blocked)


def rotate_passwords(creds: DataFrame, users: DataFrame, requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Changed credential columns for credentials with a winning request not blocked by the state rule."""
    staged = _credentials_with_winner(creds, users, password_winners(requests)).where("_applies")
    return staged.select(
        "id_credencial",
        "usuario_id",
        F.col("_new.hash_password").alias("hash_password"),
        F.col("_new.salt").alias("salt"),
        as_of_literal(as_of).alias("ultimo_cambio"),
        F.lit(False).alias("requiere_reset"),
    )


def apply_password_requests(
    creds: DataFrame, users: DataFrame, requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """The whole credential table after the password requests, and the rejected requests with a reason."""
    return apply_password_winners(creds, users, password_winners(requests), as_of), rejected_password_requests(
        creds, users, requests
    )


def rejected_password_requests(creds: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests, each once, whose user has no credential or one that the state rule keeps from changing."""
    deduped = distinct_by_key(requests, "seq")
    marked = mark_inactive_owner(creds.select("usuario_id", "estado"), users)
    blocked_users = marked.where(is_state("estado", STATE_ACTIVE) & F.col("_owner_inactive")).select("usuario_id")
    rejected_rule = deduped.join(blocked_users, "usuario_id", "left_semi").withColumn(
        "motivo", F.lit("credencial ACTIVO de usuario INACTIVO")
    )
    owners = creds.select("usuario_id").distinct()
    rejected_owner = deduped.join(owners, "usuario_id", "left_anti").withColumn("motivo", F.lit("sin credencial"))
    return rejected_rule.unionByName(rejected_owner)


def apply_password_winners(
    creds: DataFrame, users: DataFrame, winners: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Credentials after the winning request per owner (``usuario_id``, struct ``_new``)."""
    staged = _credentials_with_winner(creds, users, winners)
    applies = F.col("_applies")
    return staged.withColumns(
        {
            "hash_password": F.when(applies, F.col("_new.hash_password")).otherwise(F.col("hash_password")),
            "salt": F.when(applies, F.col("_new.salt")).otherwise(F.col("salt")),
            "ultimo_cambio": F.when(applies, as_of_literal(as_of)).otherwise(F.col("ultimo_cambio")),
            "requiere_reset": F.when(applies, F.lit(False)).otherwise(F.col("requiere_reset")),
        }
    ).select(*CREDENCIAL.names)


def flag_winners(requests: DataFrame) -> DataFrame:
    """Per user the latest flag request with a non-NULL flag."""
    return latest_per_key(requests.where(F.col("activo").isNotNull()), "id_usuario", "seq", ["activo"])


def set_active_flag(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Before and after flag of every stored user with a winning request."""
    stored = distinct_by_key(users.select("id_usuario", "activo"), "id_usuario")
    return stored.join(flag_winners(requests), "id_usuario", "inner").select(
        "id_usuario", F.col("activo").alias("activo_antes"), F.col("_new.activo").alias("activo_despues")
    )


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    return distinct_by_key(attempts, "request_id", "attempt")


def exhausted_requests(attempts: DataFrame) -> DataFrame:
    """Requests whose attempts 1, 2 and 3 are all recorded failed: (request_id, id_usuario)."""
    failed = distinct_attempts(attempts).where(
        F.col("failed") & F.col("attempt").between(1, MAX_ATTEMPTS)
    )
    return (
        failed.groupBy("request_id", "id_usuario")
        .agg(F.countDistinct("attempt").alias("_failed"))
        .where(F.col("_failed") == MAX_ATTEMPTS)
        .select("request_id", "id_usuario")
    )


LOG_ENTRY_COLUMNS = [
    "request_id", "id_usuario", "fecha_hora", "procedimiento", "nivel", "codigo_sql", "estado_sql", "mensaje_error",
    "intentos",
]


def attempt_events(attempts: DataFrame) -> DataFrame:
    """``(request_id, id_usuario, nivel, intentos)``: a WARN per failed attempt, an ERROR per exhausted request."""
    warns = distinct_attempts(attempts).where(F.col("failed")).select(
        "request_id", "id_usuario", F.lit("WARN").alias("nivel"), F.col("attempt").cast("int").alias("intentos")
    )
    errors = exhausted_requests(attempts).select(
        "request_id", "id_usuario", F.lit("ERROR").alias("nivel"), F.lit(MAX_ATTEMPTS).cast("int").alias("intentos")
    )
    return warns.unionByName(errors)


def log_entries(events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Error-log rows for retry events, with the procedure's fixed code, state and messages."""
    message = F.when(
        F.col("nivel") == "WARN", F.concat(F.lit(WARN_MESSAGE), F.col("intentos").cast("string"))
    ).otherwise(F.concat(F.lit(ERROR_MESSAGE_START), F.col("id_usuario").cast("string"), F.lit(ERROR_MESSAGE_END)))
    return events.select(
        "request_id",
        "id_usuario",
        as_of_literal(as_of).alias("fecha_hora"),
        F.lit(RETRY_PROCEDURE).alias("procedimiento"),
        "nivel",
        F.lit(DEADLOCK_CODE).cast("int").alias("codigo_sql"),
        F.lit(DEADLOCK_STATE).alias("estado_sql"),
        message.alias("mensaje_error"),
        F.col("intentos").cast("int").alias("intentos"),
    )


def attempt_log(attempts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Retry warnings (one per failed attempt) and final errors (one per exhausted request)."""
    return log_entries(attempt_events(attempts), as_of)


def log_rows_with_ids(entries: DataFrame, stored_log: DataFrame) -> DataFrame:
    """Give new log entries ``id_log`` values above the stored maximum, in request and attempt order."""
    ordered = entries.withColumn(
        "_order",
        F.col("request_id") * F.lit(8) + F.when(F.col("nivel") == "ERROR", F.lit(7)).otherwise(F.col("intentos")),
    )
    with_ids = assign_ids(ordered, max_id(stored_log, "id_log"), "id_log", "_order")
    return with_ids.select(*LOG_ERRORES.names)


def apply_flag_requests(users: DataFrame, requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """The usuario table after the flag requests whose attempts did not run out; only ``activo`` changes."""
    exhausted = exhausted_requests(attempts).select(F.col("request_id").alias("seq"))
    applying = requests.join(exhausted, "seq", "left_anti")
    return apply_latest(users, flag_winners(applying), "id_usuario", ["activo"]).select(*USUARIO.names)


def accepted_state_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """State requests for stored users with a value in the domain, normalised to its spelling."""
    normal = (
        F.when(ci_equals("estado", STATE_ACTIVE), F.lit(STATE_ACTIVE))
        .when(ci_equals("estado", STATE_INACTIVE), F.lit(STATE_INACTIVE))
    )
    known = users.select("id_usuario").distinct()
    return (
        requests.withColumn("_state", normal)
        .where(F.col("_state").isNotNull())
        .join(known, "id_usuario", "left_semi")
    )


def rejected_state_requests(requests: DataFrame) -> DataFrame:
    invalid = requests.where(~F.coalesce(ci_equals("estado", STATE_ACTIVE) | ci_equals("estado", STATE_INACTIVE), F.lit(False)))
    return distinct_by_key(invalid, "seq").withColumn("motivo", F.lit("estado fuera del dominio"))


def state_aggregates(accepted: DataFrame) -> DataFrame:
    """Per user: the last accepted state, the last INACTIVO request and the first ACTIVO request.

    All three are mergeable aggregates (map-side partial results), so a busy
    user's many requests never gather in one task, and a stream can keep them
    as running state.
    """
    return accepted.groupBy("id_usuario").agg(
        F.max_by(F.col("_state"), F.col("seq")).alias("_final"),
        F.max(F.when(F.col("_state") == STATE_INACTIVE, F.col("seq"))).alias("_last_inactive"),
        F.min(F.when(F.col("_state") == STATE_ACTIVE, F.col("seq"))).alias("_first_active"),
    )


def transitions_from(per_user: DataFrame, users: DataFrame) -> DataFrame:
    """Final state and whether the requests deactivated the user, from :func:`state_aggregates`.

    Requests apply in ``seq`` order. A change to INACTIVO happens exactly when
    an INACTIVO request follows a state that is not INACTIVO: for a user that
    starts non-inactive (NULL included), any INACTIVO request; for one that
    starts INACTIVO, an INACTIVO request after an ACTIVO one.
    """
    stored = distinct_by_key(users.select("id_usuario", "estado"), "id_usuario")
    joined = per_user.join(stored, "id_usuario")
    starts_inactive = is_state("estado", STATE_INACTIVE)
    deactivates = F.when(starts_inactive, F.coalesce(F.col("_first_active") < F.col("_last_inactive"), F.lit(False))).otherwise(
        F.col("_last_inactive").isNotNull()
    )
    return joined.select("id_usuario", F.col("_final").alias("estado_final"), deactivates.alias("desactiva"))


def state_transitions(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per user with an accepted request: final state and whether any request deactivated it."""
    return transitions_from(state_aggregates(accepted_state_requests(requests, users)), users)


def apply_state_requests(users: DataFrame, creds: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Summary per user, the new usuario table and the new credential table."""
    return apply_state_transitions(users, creds, state_transitions(requests, users))


def apply_state_transitions(
    users: DataFrame, creds: DataFrame, transitions: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Summary per user, new users and new credentials from per-user transitions."""
    deactivated = transitions.where("desactiva").select(F.col("id_usuario").alias("usuario_id"))
    cred_marked = creds.join(deactivated.withColumn("_deact", F.lit(True)), "usuario_id", "left").withColumn(
        "_deact", F.coalesce(F.col("_deact"), F.lit(False))
    )
    changed = F.col("_deact") & ~is_state("estado", STATE_INACTIVE)
    counts = (
        cred_marked.where(changed)
        .groupBy("usuario_id")
        .agg(F.count(F.lit(1)).alias("credenciales_inactivadas"))
        .withColumnRenamed("usuario_id", "id_usuario")
    )
    summary = transitions.join(counts, "id_usuario", "left").select(
        "id_usuario",
        F.col("estado_final").alias("estado"),
        F.coalesce(F.col("credenciales_inactivadas"), F.lit(0)).cast("long").alias("credenciales_inactivadas"),
    )
    new_creds = cred_marked.withColumn(
        "estado", F.when(F.col("_deact"), F.lit(STATE_INACTIVE)).otherwise(F.col("estado"))
    ).select(*CREDENCIAL.names)
    return summary, apply_final_states(users, transitions), new_creds


def apply_final_states(users: DataFrame, transitions: DataFrame) -> DataFrame:
    """Users with the final state of their requests."""
    finals = transitions.select("id_usuario", F.struct(F.col("estado_final").alias("estado")).alias("_new"))
    return apply_latest(users, finals, "id_usuario", ["estado"]).select(*USUARIO.names)


def credential_state_history(users: DataFrame, creds: DataFrame, requests: DataFrame) -> DataFrame:
    """Each change of a user's state by the requests, in ``seq`` order, and whether it deactivated credentials.

    Changes alternate between the two states, so the first one to INACTIVO,
    the only one that can find a credential still active, is a user's first or
    second change.
    """
    width = range_width(requests, "seq")
    accepted = distinct_by_key(accepted_state_requests(requests, users).select("id_usuario", "seq", "_state"), "seq")
    stored = distinct_by_key(users.select("id_usuario", "estado"), "id_usuario")
    changes = (
        add_previous(accepted, "id_usuario", "seq", width, ["_state"])
        .join(stored, "id_usuario")
        .withColumn("estado_antes", F.coalesce("previous__state", "estado"))
        .where(~same_ci("estado_antes", "_state"))
    )
    open_owners = creds.where(~is_state("estado", STATE_INACTIVE)).select(F.col("usuario_id").alias("id_usuario")).distinct()
    first_inactive = (F.col("_state") == STATE_INACTIVE) & (F.col("nth") <= 2)
    return (
        add_numbers(changes, "id_usuario", "seq", width)
        .join(open_owners.withColumn("_open", F.lit(True)), "id_usuario", "left")
        .select(
            "id_usuario",
            F.col("nth").alias("orden"),
            "seq",
            "estado_antes",
            F.col("_state").alias("estado_despues"),
            (first_inactive & F.col("_open").isNotNull()).alias("desactiva_credenciales"),
        )
    )


def request_outcomes(
    users: DataFrame, creds: DataFrame, states: DataFrame, flags: DataFrame, passwords: DataFrame, attempts: DataFrame
) -> DataFrame:
    """What became of every state, flag and password request, each listed once.

    ``users`` and ``creds`` are the tables after the state requests, which
    decide whether a password may change. A request whose user, state or flag
    keeps it from applying says so; of the others, the latest per kind and user
    is applied and replaces those before it.
    """
    stored = distinct_by_key(users.select("id_usuario", "estado"), "id_usuario").select(
        "id_usuario", is_state("estado", STATE_INACTIVE).alias("_inactive")
    )
    owned = creds.groupBy(F.col("usuario_id").alias("id_usuario")).agg(
        F.bool_and(is_state("estado", STATE_ACTIVE)).alias("_all_active")
    )
    exhausted = exhausted_requests(attempts).select(F.lit("activo").alias("kind"), F.col("request_id").alias("seq")).distinct()
    valid_state = F.coalesce(ci_equals("estado", STATE_ACTIVE) | ci_equals("estado", STATE_INACTIVE), F.lit(False))
    requests = (
        states.select(F.lit("estado").alias("kind"), "seq", "id_usuario", (~valid_state).alias("_invalid"))
        .union(flags.select(F.lit("activo"), "seq", "id_usuario", F.col("activo").isNull()))
        .union(passwords.select(F.lit("password"), "seq", "usuario_id", F.lit(False)))
    )
    known = (
        distinct_by_key(requests, "kind", "seq")
        .join(stored, "id_usuario", "left")
        .join(owned, "id_usuario", "left")
        .join(exhausted.withColumn("_exhausted", F.lit(True)), ["kind", "seq"], "left")
    )
    password = F.col("kind") == "password"
    problem = (
        F.when(F.col("_invalid") | (password & F.col("_all_active") & F.col("_inactive")), "rejected")
        .when(F.col("_inactive").isNull() | (password & F.col("_all_active").isNull()), "unknown")
        .when(F.col("_exhausted"), "exhausted")
    )
    judged = known.select("kind", "seq", "id_usuario", problem.alias("_problem"))
    last = judged.where("_problem IS NULL").groupBy("kind", "id_usuario").agg(F.max("seq").alias("_last"))
    outcome = F.coalesce("_problem", F.when(F.col("seq") < F.col("_last"), "superseded").otherwise("applied"))
    return judged.join(last, ["kind", "id_usuario"], "left").select("kind", "seq", "id_usuario", outcome.alias("outcome"))

"""Apply request and change streams with progress that survives restarts.

Each job reads one input table as a file stream and keeps its running result
in Spark's state store (a streaming aggregation per key), with progress checkpointed under ``<out>/_progress``. Every micro-batch
writes its output to its own ``batch=<id>`` folder in overwrite mode, so a
batch that is replayed after a failure rewrites the same rows instead of
adding them again. The tables written to ``out`` are the fixed starting tables
overlaid with the newest batch output per key, which equals the batch jobs' result once
the whole input has arrived, whatever the arrival order.

``trigger(availableNow=True)`` processes what has arrived and stops; run the
same call again (same ``out``) to pick up later files. A long-running service
would use a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.functions.expressions import DEFAULT_AS_OF
from acctlake.operators import changelog, updates
from acctlake.operators.ids import assign_ids
from acctlake.plans.loads import signup_candidates
from acctlake.schema import CREDENCIAL, LOG_ERRORES, SPECS, USUARIO
from acctlake.session import scratch_dir
from acctlake.sources.tables import aside_of, read_input, replace_published, table_path

BATCH = "batch"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a file stream with its declared schema.

    A table stored as a folder streams its files as they arrive; a table
    stored as one file is streamed from its folder with a file-name filter.
    ``files_per_batch`` limits how many files one micro-batch takes.
    """
    spec = SPECS[name]
    path = table_path(folder, name)
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if spark.read.schema(spec.schema).parquet(path).inputFiles():
        # A run takes the files that are there when it starts; a stream itself would fill missing columns with NULL.
        read_input(spark, folder, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def _batch_path(out: str, name: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/{name}/{BATCH}={batch_id}"


def _write_batch(df: DataFrame, out: str, name: str, batch_id: int) -> DataFrame:
    """Write one micro-batch output (idempotent on replay) and return it read back."""
    path = _batch_path(out, name, batch_id)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def batches(spark: SparkSession, out: str, name: str, before: int | None = None) -> DataFrame | None:
    """Every batch output written under ``name`` (those below ``before`` only), or None."""
    path = f"{out.rstrip('/')}/{name}"
    if not _is_dir(spark, path):
        return None
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH) < F.lit(before))
    return df


def publish(df: DataFrame, out: str, name: str) -> DataFrame:
    """Replace the table ``name`` of ``out`` with the state reached so far, once that is written, and read it back."""
    path = table_path(out, name)
    aside = aside_of(path)
    df.write.parquet(aside)
    replace_published(df.sparkSession, aside, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_rejected(spark: SparkSession, out: str, name: str) -> None:
    """Publish the rejected requests of all batches; one that was delivered again counts once."""
    found = batches(spark, out, "_rechazos")
    if found is not None:
        publish(found.drop(BATCH).dropDuplicates(["seq"]), out, name)


def newest_per_key(df: DataFrame, key: str) -> DataFrame:
    """The row of the newest batch per key (batch outputs are cumulative per key)."""
    cols = [c for c in df.columns if c not in (key, BATCH)]
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r")).select(key, "_r.*")


def run_stream(
    stream: DataFrame, out: str, label: str, on_batch: Callable[[DataFrame, int], None], mode: str = "update"
) -> None:
    """Run ``on_batch`` over the available input with a checkpoint under ``out``; block until done."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out.rstrip('/')}/_progress/{label}")
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- password requests


def stream_password_requests(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply streamed password requests; writes and returns the credential table, and writes rejected requests."""
    out = out or scratch_dir(spark, "stream_password_requests")
    users = read_input(spark, folder, "usuario")
    creds = read_input(spark, folder, "credencial_acceso")
    requests = stream_table(spark, folder, "solicitud_password", files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        won = _write_batch(batch.select("usuario_id", "_new"), out, "_ganadores", batch_id)
        touched = creds.join(won.select("usuario_id"), "usuario_id", "left_semi")
        changed = updates.apply_password_winners(touched, users, won, as_of)
        _write_batch(changed, out, "_credenciales_cambiadas", batch_id)

    def on_rejected(batch: DataFrame, batch_id: int) -> None:
        _write_batch(updates.rejected_password_requests(creds, users, batch), out, "_rechazos", batch_id)

    run_stream(updates.password_winners(requests), out, "solicitud_password", on_batch)
    run_stream(requests, out, "solicitud_password_rechazos", on_rejected, mode="append")
    publish_rejected(spark, out, "solicitud_password_rechazada")
    changed = batches(spark, out, "_credenciales_cambiadas")
    return publish(overlay_rows(creds, changed, "id_credencial", CREDENCIAL.names), out, CREDENCIAL.name)


def overlay_rows(base: DataFrame, changed: DataFrame | None, key: str, columns: list[str]) -> DataFrame:
    """``base`` with each row replaced by the newest changed version of its key."""
    if changed is None:
        return base.select(*columns)
    newest = newest_per_key(changed.select(key, *[c for c in columns if c != key], BATCH), key)
    marked = newest.select(key, F.struct(*[c for c in columns if c != key]).alias("_new"))
    return updates.apply_latest(base, marked, key, [c for c in columns if c != key]).select(*columns)


# ---------------------------------------------------------------- flag requests


def stream_flag_requests(
    spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Apply streamed active-flag requests and write the users; returns the flag before and after per changed user."""
    out = out or scratch_dir(spark, "stream_flag_requests")
    users = read_input(spark, folder, "usuario")
    winners = updates.flag_winners(stream_table(spark, folder, "solicitud_activo", files_per_batch))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select("id_usuario", F.col("_new.activo").alias("activo")), out, "_ganadores", batch_id)

    run_stream(winners, out, "solicitud_activo", on_batch)
    won = batches(spark, out, "_ganadores")
    if won is None:
        won = users.select("id_usuario", "activo").limit(0).withColumn(BATCH, F.lit(0))
    newest = newest_per_key(won, "id_usuario").select("id_usuario", F.struct("activo").alias("_new"))
    publish(updates.apply_latest(users, newest, "id_usuario", ["activo"]).select(*USUARIO.names), out, USUARIO.name)
    stored = users.select("id_usuario", F.col("activo").alias("activo_antes")).distinct()
    return stored.join(newest, "id_usuario").select("id_usuario", "activo_antes", F.col("_new.activo").alias("activo_despues"))


# ---------------------------------------------------------------- state requests


def stream_state_requests(
    spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Apply streamed state requests in seq order per user; returns the per-user summary."""
    out = out or scratch_dir(spark, "stream_state_requests")
    users = read_input(spark, folder, "usuario")
    creds = read_input(spark, folder, "credencial_acceso")
    requests = stream_table(spark, folder, "solicitud_estado", files_per_batch)
    running = updates.state_aggregates(updates.accepted_state_requests(requests, users))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, "_estado_acumulado", batch_id)

    def on_rejected(batch: DataFrame, batch_id: int) -> None:
        _write_batch(updates.rejected_state_requests(batch), out, "_rechazos", batch_id)

    run_stream(running, out, "solicitud_estado", on_batch)
    run_stream(requests, out, "solicitud_estado_rechazos", on_rejected, mode="append")
    publish_rejected(spark, out, "solicitud_estado_rechazada")
    acc = batches(spark, out, "_estado_acumulado")
    if acc is None:
        return spark.createDataFrame([], "id_usuario bigint, estado string, credenciales_inactivadas bigint")
    transitions = updates.transitions_from(newest_per_key(acc, "id_usuario"), users)
    summary, new_users, new_creds = updates.apply_state_transitions(users, creds, transitions)
    publish(new_users, out, USUARIO.name)
    publish(new_creds, out, CREDENCIAL.name)
    return summary


# ---------------------------------------------------------------- change log


def stream_change_log(
    spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Apply the streamed change log; writes and returns the usuario table, one row per stored row."""
    out = out or scratch_dir(spark, "stream_change_log")
    users = read_input(spark, folder, "usuario")
    running = changelog.last_writes(changelog.committed(stream_table(spark, folder, "cambios", files_per_batch)))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, "_ultimas_escrituras", batch_id)

    run_stream(running, out, "cambios", on_batch)
    acc = batches(spark, out, "_ultimas_escrituras")
    if acc is None:
        return publish(users, out, USUARIO.name)
    final = changelog.overlay_writes(users, newest_per_key(acc, "id_usuario")).select(*USUARIO.names)
    return publish(final, out, USUARIO.name)


# ---------------------------------------------------------------- attempt log

def stream_attempt_log(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append retry warnings and final errors as attempt records stream in; returns the appended rows.

    A running aggregate per request holds the attempts that failed so far, so a
    repeated or late attempt adds nothing. Each batch logs what the request has
    reached and no earlier batch has logged. The error log in ``out`` holds the
    stored rows and the appended ones, whose ``id_log`` continue above them.
    """
    out = out or scratch_dir(spark, "stream_attempt_log")
    stored_log = read_input(spark, folder, "log_errores")
    base_id = stored_log.agg(F.coalesce(F.max("id_log"), F.lit(0))).first()[0]
    failed = stream_table(spark, folder, "intentos", files_per_batch).where(
        F.col("failed") & F.col("attempt").between(1, updates.MAX_ATTEMPTS)
    )
    running = failed.groupBy("request_id", "id_usuario").agg(F.collect_set("attempt").alias("attempts"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = batches(spark, out, "_log_anexado", before=batch_id)
        start = base_id if earlier is None else max(base_id, earlier.agg(F.max("id_log")).first()[0] or base_id)
        reached = batch.select("request_id", "id_usuario", F.explode("attempts").alias("attempt"), F.lit(True).alias("failed"))
        events = updates.attempt_events(reached)
        if earlier is not None:
            events = events.join(earlier, ["request_id", "nivel", "intentos"], "left_anti")
        rows = updates.log_entries(events, as_of)
        ordered = rows.withColumn(
            "_order",
            F.col("request_id") * F.lit(8) + F.when(F.col("nivel") == "ERROR", F.lit(7)).otherwise(F.col("intentos")),
        )
        _write_batch(assign_ids(ordered, start, "id_log", "_order").drop("_order"), out, "_log_anexado", batch_id)

    run_stream(running, out, "intentos", on_batch)
    appended = batches(spark, out, "_log_anexado")
    if appended is None:
        publish(stored_log, out, LOG_ERRORES.name)
        return updates.attempt_log(read_input(spark, folder, "intentos").limit(0), as_of)
    publish(stored_log.unionByName(appended.select(*LOG_ERRORES.names)), out, LOG_ERRORES.name)
    return appended.select(*updates.LOG_ENTRY_COLUMNS)


# ---------------------------------------------------------------- sign-ups


def stream_signups(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load streamed sign-ups into the users with defaults, new ids and checks; returns the checked rows.

    Each batch is checked against the stored users and the users loaded by
    earlier batches. A batch whose candidates all pass is loaded; a batch with
    any violation is set aside whole with its violation lists.
    """
    out = out or scratch_dir(spark, "stream_signups")
    stored = read_input(spark, folder, "usuario")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        loaded = batches(spark, out, "usuario_altas", before=batch_id)
        known = stored if loaded is None else stored.unionByName(loaded.select(*USUARIO.names))
        arrived = _write_batch(batch.dropDuplicates(["seq"]), out, "altas_recibidas", batch_id).drop(BATCH)
        checked = _write_batch(signup_candidates(known, arrived, as_of), out, "altas_revisadas", batch_id)
        valid = checked.where(F.size("violations") > 0).limit(1).count() == 0
        _write_batch(checked.where(F.lit(valid)).drop(BATCH), out, "usuario_altas", batch_id)
        _write_batch(checked.where(F.lit(not valid)).drop(BATCH), out, "altas_rechazadas", batch_id)

    run_stream(stream_table(spark, folder, "alta_usuario", files_per_batch), out, "alta_usuario", on_batch, "append")
    loaded = batches(spark, out, "usuario_altas")
    publish(stored if loaded is None else stored.unionByName(loaded.select(*USUARIO.names)), out, USUARIO.name)
    parts = [p for p in (batches(spark, out, "usuario_altas"), batches(spark, out, "altas_rechazadas")) if p is not None]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.drop(BATCH)

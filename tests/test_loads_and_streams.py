"""Laws of the loads and the streams: reruns add nothing, stops resume to the same tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from acctlake.plans import history, loads, maintenance, quality
from acctlake.schema import CREDENCIAL, USUARIO
from acctlake.sources.tables import copy_once, read_input, table_exists, table_path, write_table
from acctlake.streaming import requests as streams


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def copy_tables(spark, src: str, dst: str, names: list[str]) -> None:
    for name in names:
        spark.read.parquet(table_path(src, name)).write.parquet(table_path(dst, name))


def test_bulk_load_rerun_adds_nothing_and_resume_matches(spark, sf0001, workdir):
    whole = f"{workdir}/whole"
    added = loads.bulk_load_accounts(spark, sf0001, out=whole, n=300)
    assert added.count() == 300
    again = {r.table_name: r.rows_added for r in loads.resume_bulk_load(spark, whole, out=whole, n=300).collect()}
    assert again == {"usuario": 0, "credencial_acceso": 0}

    # Stop after the user write: only the users of the load are stored.
    stopped = f"{workdir}/stopped"
    copy_tables(spark, sf0001, stopped, ["usuario", "credencial_acceso"])
    users = read_input(spark, stopped, "usuario")
    staged = loads.load_candidates(users, spark, 300, loads.DEFAULT_AS_OF)
    staged.write.parquet(f"{workdir}/staged")
    write_table(spark.read.parquet(f"{workdir}/staged"), table_path(stopped, "usuario"), USUARIO, "append")
    resumed = {r.table_name: r.rows_added for r in loads.resume_bulk_load(spark, stopped, out=stopped, n=300).collect()}
    assert resumed["usuario"] == 0 and resumed["credencial_acceso"] > 0
    for spec in (USUARIO, CREDENCIAL):
        assert rows(read_input(spark, stopped, spec.name)) == rows(read_input(spark, whole, spec.name))


def test_load_signups_writes_nothing_when_a_candidate_is_invalid(spark, sf0001, workdir):
    out = f"{workdir}/db"
    checked = loads.load_signups(spark, sf0001, out=out)
    assert checked.where(F.size("violations") > 0).count() > 0
    assert not table_exists(spark, table_path(out, "usuario"))


def test_full_build_reports_the_promised_counts(spark, sf0001, workdir):
    report = {r.check_name: r.value for r in loads.full_account_build(spark, sf0001, out=f"{workdir}/b", n=50).collect()}
    assert report == {
        "usuarios": 50, "credenciales": 50, "credenciales_huerfanas": 0, "estados_usuario": 2,
        "estados_credencial": 2, "valores_activo": 2, "usuarios_sin_nombre_o_apellido": 0,
    }


def test_password_stream_survives_restarts_and_late_files(spark, sf0001, workdir):
    src = f"{workdir}/src"
    copy_tables(spark, sf0001, src, ["usuario", "credencial_acceso"])
    requests = spark.read.parquet(table_path(sf0001, "solicitud_password"))
    target = table_path(src, "solicitud_password")
    # Files arrive out of seq order: the odd seqs first, then the rest, then a redelivery.
    requests.where(F.col("seq") % 2 == 1).repartition(2).write.parquet(target)
    out = f"{workdir}/out"
    streams.stream_password_requests(spark, src, out=out)
    requests.where(F.col("seq") % 2 == 0).repartition(2).write.mode("append").parquet(target)
    streams.stream_password_requests(spark, src, out=out)
    requests.where(F.col("seq") % 5 == 0).write.mode("append").parquet(target)
    final = streams.stream_password_requests(spark, src, out=out)
    expected = maintenance.apply_password_requests(spark, src, out=f"{workdir}/batch")
    assert rows(final) == rows(expected) == rows(read_input(spark, out, "credencial_acceso"))
    refused = table_path(out, "solicitud_password_rechazada")
    assert rows(spark.read.parquet(refused)) == rows(
        spark.read.parquet(table_path(f"{workdir}/batch", "solicitud_password_rechazada"))
    )


def test_state_flag_and_change_streams_write_the_batch_result(spark, sf0001, workdir):
    src = f"{workdir}/src"
    copy_tables(spark, sf0001, src, ["usuario", "credencial_acceso"])
    jobs = {
        "solicitud_estado": (streams.stream_state_requests, maintenance.apply_state_requests, ["usuario", "credencial_acceso"]),
        "solicitud_activo": (streams.stream_flag_requests, lambda s, f, out: maintenance.set_active_flag(s, f), []),
        "cambios": (streams.stream_change_log, history.apply_change_log, ["usuario"]),
    }
    for name, (stream, batch, tables) in jobs.items():
        arriving = spark.read.parquet(table_path(sf0001, name))
        target, out = table_path(src, name), f"{workdir}/{name}"
        late = F.col(arriving.columns[0]) % 2 == 0
        arriving.where(~late).repartition(2).write.parquet(target)
        stream(spark, src, out=out, files_per_batch=1)
        arriving.where(late).unionByName(arriving.limit(20)).write.mode("append").parquet(target)
        final = stream(spark, src, out=out)
        assert rows(final) == rows(batch(spark, src, out=f"{out}-batch")), name
        for table in tables:
            assert rows(read_input(spark, out, table)) == rows(read_input(spark, f"{out}-batch", table)), (name, table)
    refused = [spark.read.parquet(table_path(f"{workdir}/solicitud_estado{x}", "solicitud_estado_rechazada")) for x in ("", "-batch")]
    assert rows(refused[0]) == rows(refused[1])


def test_bulk_load_with_the_same_arguments_adds_nothing(spark, sf0001, workdir):
    out = f"{workdir}/db"
    copy_once(read_input(spark, sf0001, "usuario"), table_path(out, "usuario"), USUARIO)  # a run stopped between two copies
    assert loads.bulk_load_accounts(spark, sf0001, out=out, n=60).count() == 60
    assert loads.bulk_load_accounts(spark, sf0001, out=out, n=60).count() == 0
    for _ in range(2):
        assert loads.full_account_build(spark, sf0001, out=f"{workdir}/b", n=20).count() == 7


def test_a_second_attempt_log_continues_the_ids(spark, sf0001, workdir):
    for _ in range(2):
        added = maintenance.attempt_log(spark, sf0001, out=workdir).count()
    log = read_input(spark, workdir, "log_errores")
    assert log.count() == log.select("id_log").distinct().count() == read_input(spark, sf0001, "log_errores").count() + 2 * added


def test_attempt_stream_emits_each_row_once(spark, sf0001, workdir):
    src = f"{workdir}/src"
    copy_tables(spark, sf0001, src, ["log_errores"])
    attempts = spark.read.parquet(table_path(sf0001, "intentos"))
    target = table_path(src, "intentos")
    attempts.where(F.col("attempt") == 3).write.parquet(target)
    out = f"{workdir}/out"
    streams.stream_attempt_log(spark, src, out=out)
    attempts.where(F.col("attempt") < 3).repartition(3).write.mode("append").parquet(target)
    attempts.write.mode("append").parquet(target)
    final = streams.stream_attempt_log(spark, src, out=out)
    expected = maintenance.attempt_log(spark, src, out=f"{workdir}/batch")
    assert rows(final) == rows(expected)
    log = read_input(spark, out, "log_errores")
    assert log.count() == read_input(spark, src, "log_errores").count() + expected.count()
    assert log.select("id_log").distinct().count() == log.count()


def test_one_credential_breaking_the_rule_refuses_the_whole_reset(spark, sf0001, workdir):
    refused = maintenance.force_password_reset(spark, sf0001, out=f"{workdir}/refused")
    assert refused.where("breaks_rule").count() > 0 and refused.where("applied").count() == 0
    assert not table_exists(spark, table_path(f"{workdir}/refused", "credencial_acceso"))

    src, out = f"{workdir}/repaired", f"{workdir}/done"
    quality.repair_credential_states(spark, sf0001, out=src)
    copy_tables(spark, sf0001, src, ["usuario"])
    done = maintenance.force_password_reset(spark, src, out=out)
    assert done.where("applied and not breaks_rule").count() == refused.count()
    flagged = read_input(spark, out, "credencial_acceso").where("requiere_reset").join(done, "id_credencial", "left_semi")
    assert flagged.count() == refused.count()

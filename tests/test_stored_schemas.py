"""Every file of a stored table must hold the declared columns, whichever file Spark looks at."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from acctlake.schema import CREDENCIAL, USUARIO
from acctlake.sources.tables import SchemaMismatch, read_input, read_table, write_table
from acctlake.streaming.requests import stream_table


@pytest.mark.parametrize("odd_first", [True, False])
@pytest.mark.parametrize("change", ["lacks a column", "another type"])
def test_one_odd_file_refuses_the_table(spark, sf0001, workdir, change, odd_first):
    users = read_input(spark, sf0001, "usuario").coalesce(1)
    odd = users.drop("email") if change == "lacks a column" else users.withColumn("id_usuario", F.col("id_usuario").cast("int"))
    for part in (odd, users) if odd_first else (users, odd):
        part.write.mode("append").parquet(f"{workdir}/t")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{workdir}/t", USUARIO)


def test_files_may_differ_in_extra_columns_and_time_encoding(spark, sf0001, workdir):
    setting = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(setting)
    creds = read_input(spark, sf0001, "credencial_acceso")
    try:
        for kind in ("INT96", "TIMESTAMP_MICROS"):
            spark.conf.set(setting, kind)
            write_table(creds, f"{workdir}/c", CREDENCIAL, "append")
    finally:
        spark.conf.set(setting, before)
    creds.withColumn("nota", F.lit(1)).write.mode("append").parquet(f"{workdir}/c")
    assert read_table(spark, f"{workdir}/c", CREDENCIAL).count() == 3 * creds.count()


def test_streamed_files_are_checked_too(spark, sf0001, workdir):
    requests = read_input(spark, sf0001, "solicitud_activo").coalesce(1)
    path = f"{workdir}/solicitud_activo.parquet"
    requests.limit(0).write.parquet(path)
    assert stream_table(spark, workdir, "solicitud_activo").isStreaming
    requests.drop("activo").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        stream_table(spark, workdir, "solicitud_activo")

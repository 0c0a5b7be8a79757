"""The clustered credential layout keeps every row and lets filters read less."""

from __future__ import annotations

from pathlib import Path

import datetime as dt
import glob
from collections import Counter

import pyarrow.parquet as pq
import pytest

from acctlake.functions.collation import ci
from acctlake.schema import CREDENCIAL, USUARIO
from acctlake.sources.layout import read_back, read_clustered, read_clustered_users, write_clustered, write_clustered_users, write_on_curve
from acctlake.sources.tables import aside_of, read_input, replace_published

def scan_metrics(df) -> dict:
    """Metrics of the Parquet scan after running ``df``: files, partitions and rows read."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    for i in range(leaves.size()):
        metrics = leaves.apply(i).metrics()
        if metrics.contains("numFiles"):
            names = ("numFiles", "numPartitions", "numOutputRows")
            return {k: metrics.apply(k).value() for k in names if metrics.contains(k)}
    raise AssertionError("no file scan in the plan")


LO = dt.datetime(2025, 6, 1, 0, 0, 0)
HI = dt.datetime(2025, 6, 1, 6, 0, 0)


def test_layout_keeps_rows_and_prunes(spark, sf001, workdir):
    creds = read_input(spark, sf001, "credencial_acceso")
    path = f"{workdir}/creds"
    write_clustered(creds, path)
    back = read_back(spark, path)
    assert back.schema == creds.select(*CREDENCIAL.names).schema or back.columns == CREDENCIAL.names
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, creds.collect()))

    active = read_clustered(spark, path, state="activo")
    assert scan_metrics(active)["numPartitions"] == 1
    expected = creds.where(ci("estado") == "activo")
    assert Counter(map(tuple, active.collect())) == Counter(map(tuple, expected.collect()))

    in_range = read_clustered(spark, path, lo=LO, hi=HI)
    lo_utc, hi_utc = LO.replace(tzinfo=dt.timezone.utc), HI.replace(tzinfo=dt.timezone.utc)
    expected = [r for r in creds.collect() if r.ultima_sesion is not None
                and lo_utc <= r.ultima_sesion.replace(tzinfo=dt.timezone.utc) <= hi_utc]
    assert Counter(map(tuple, in_range.collect())) == Counter(map(tuple, expected))
    assert scan_metrics(in_range)["numOutputRows"] * 4 <= creds.count()

    groups = overlapping = 0
    for file in glob.glob(f"{path}/**/*.parquet", recursive=True):
        meta = pq.ParquetFile(file).metadata
        col = meta.schema.names.index("ultima_sesion")
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(col).statistics
            assert stats is not None and stats.has_min_max, "login times must carry min/max statistics"
            groups += 1
            lo, hi = stats.min.replace(tzinfo=None), stats.max.replace(tzinfo=None)
            overlapping += not (hi < LO or lo > HI)
    assert overlapping * 4 <= groups, f"{overlapping} of {groups} row groups overlap a six-hour range"


def test_login_times_keep_statistics_whatever_the_session_writes(spark, sf0001, workdir):
    setting = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "INT96")
    try:
        write_clustered(read_input(spark, sf0001, "credencial_acceso"), f"{workdir}/c")
        assert spark.conf.get(setting) == "INT96"
    finally:
        spark.conf.set(setting, before)
    stored = pq.ParquetFile(next(Path(workdir).glob("c/**/*.parquet"))).schema
    assert stored.column(stored.names.index("ultima_sesion")).physical_type == "INT64"


def test_user_layout_lets_lookups_read_less(spark, odd, workdir):
    users = read_input(spark, odd, "usuario")
    path = f"{workdir}/users"
    write_clustered_users(users, path)
    assert Counter(map(tuple, read_back(spark, path, USUARIO).collect())) == Counter(map(tuple, users.collect()))
    total = users.count()
    for surname in ("gómez", "GOMEZ", "Peña", "", "nobody"):
        found = read_clustered_users(spark, path, surname=surname)
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, users.where(ci("apellido") == surname).collect()))
        assert scan_metrics(found)["numOutputRows"] * 2 <= total
    for choice, rows in (({"active": False}, ~users["activo"]), ({"state": "inactivo"}, ci("estado") == "inactivo")):
        found = read_clustered_users(spark, path, **choice)
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, users.where(rows).collect()))
        assert scan_metrics(found)["numOutputRows"] < total


def test_one_layout_serves_filters_on_state_login_time_and_owner(spark, sf001, workdir):
    creds = read_input(spark, sf001, "credencial_acceso")
    path = f"{workdir}/curve"
    write_on_curve(creds, path, partitions=64)
    total = creds.count()
    last = creds.agg({"usuario_id": "max"}).first()[0]
    filters = (
        ({"state": "inactivo"}, ci("estado") == "inactivo", 0.6),
        ({"lo": LO, "hi": HI}, "ultima_sesion BETWEEN timestamp'2025-06-01 00:00:00Z' AND timestamp'2025-06-01 06:00:00Z'", 0.4),
        ({"owners": (last // 2, last // 2 + 9)}, f"usuario_id BETWEEN {last // 2} AND {last // 2 + 9}", 0.4),
    )
    for choice, rows, share in filters:
        found = read_clustered(spark, path, **choice)
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, creds.where(rows).collect()))
        assert scan_metrics(found)["numOutputRows"] <= share * total, choice


def test_curve_takes_missing_and_equal_values(spark, sf0001, workdir):
    creds = read_input(spark, sf0001, "credencial_acceso")
    same = creds.selectExpr(*(f"CAST(NULL AS timestamp) {c}" if c == "ultima_sesion" else c for c in CREDENCIAL.names))
    for name, rows in (("none", creds.limit(0)), ("same", same)):
        write_on_curve(rows, f"{workdir}/{name}")
        assert read_back(spark, f"{workdir}/{name}").count() == rows.count()


def test_a_replaced_table_keeps_its_earlier_version(spark, workdir):
    path = f"{workdir}/t.parquet"
    for rows in (3, 5):
        aside = aside_of(path)
        spark.range(rows).write.parquet(aside)
        replace_published(spark, aside, path)
    (earlier,) = glob.glob(f"{path}.old-*")
    assert (spark.read.parquet(path).count(), spark.read.parquet(earlier).count()) == (5, 3)
    with pytest.raises(Exception):
        replace_published(spark, f"{workdir}/missing", path)
    assert spark.read.parquet(path).count() == 5

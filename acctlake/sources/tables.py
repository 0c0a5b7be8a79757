"""Reading and writing account tables as Parquet.

A table lives at ``<folder>/<name>.parquet`` (one file or a folder of files).
Reads check the stored schema against the declared one instead of coercing;
writes refuse frames whose columns differ from the declaration.
"""

from __future__ import annotations

import math
import uuid
import warnings
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from acctlake.schema import SPECS, TableSpec


class SchemaMismatch(ValueError):
    """A stored table or a frame does not hold the declared columns."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StringType) and isinstance(b, T.StringType):
        return True
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return a == b


def check_columns(actual: T.StructType, spec: TableSpec, what: str, allow_extra: bool = False) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    missing = [c.name for c in spec.columns if c.name not in found]
    wrong = [
        f"{c.name}: {found[c.name].simpleString()} instead of {c.data_type}"
        for c in spec.columns
        if c.name in found and not _same_type(found[c.name], c.spark_type)
    ]
    extra = [] if allow_extra else [n for n in found if n not in spec.names]
    if missing or wrong or extra:
        raise SchemaMismatch(
            f"{what} does not match {spec.name}: missing {missing}, wrong types {wrong}, undeclared {extra}"
        )


# Stores whose files a task can open by itself, by the scheme of their addresses.
READABLE_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
FILES_PER_TASK = 256


def _file_schema(address: str) -> T.StructType:
    """The columns that the footer of one Parquet file declares, with Spark's types."""
    scheme, rest = address.split(":", 1)
    store, path = fs.FileSystem.from_uri(f"{READABLE_SCHEMES[scheme]}:{rest}")
    with store.open_input_file(path) as file:
        stored = pq.read_metadata(file).schema
    # Spark reads the older INT96 times as timestamps with a zone.
    old_times = {stored.column(i).path for i in range(len(stored)) if stored.column(i).physical_type == "INT96"}
    return T.StructType(
        [
            T.StructField(field.name, T.TimestampType() if field.name in old_times else from_arrow_type(field.type, True))
            for field in stored.to_arrow_schema()
        ]
    )


def check_files(df: DataFrame, spec: TableSpec, what: str) -> None:
    """Refuse a stored table when any of its files lacks a declared column or holds it in another type.

    Spark takes a table's schema from one file, fills columns that others lack
    with NULL and widens numbers. The footers are read in tasks; files of stores
    outside ``READABLE_SCHEMES`` are not checked, and a warning says so.
    """
    files = df.inputFiles()
    if len(files) < 2:
        return
    if (scheme := urlsplit(files[0]).scheme) not in READABLE_SCHEMES:
        warnings.warn(f"{what}: files at {scheme}: are not checked one by one", stacklevel=3)
        return

    def mismatches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for address in batch["file"]:
                schema = _file_schema(address)
                # Columns that the folders name are not in the files.
                for field in df_schema:
                    if f"/{field.name}=" in address:
                        schema = schema.add(field)
                try:
                    check_columns(schema, spec, address, allow_extra=True)
                except SchemaMismatch as mismatch:
                    found.append(str(mismatch))
            yield pd.DataFrame({"mismatch": found}, dtype=object)

    df_schema = df.schema
    names = df.sparkSession.createDataFrame(pd.DataFrame({"file": files}))
    tasks = math.ceil(len(files) / FILES_PER_TASK)
    if bad := names.repartition(tasks).mapInPandas(mismatches, "mismatch string").take(1):
        raise SchemaMismatch(f"{what}: {bad[0].mismatch}")


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Full scan with the declared schema; fails on a missing or mistyped column in any file.

    The schemas come from the Parquet footers, so the check costs no scan.
    Undeclared extra columns are left out of the result.
    """
    stored = spark.read.parquet(path)
    check_columns(stored.schema, spec, f"stored table {path}", allow_extra=True)
    check_files(stored, spec, f"stored table {path}")
    return stored.select(*spec.names)


def read_own(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """A table of ``folder`` that the running job has just written whole, so its files need no check."""
    return spark.read.parquet(table_path(folder, spec.name)).select(*spec.names)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` with its declared schema."""
    return read_table(spark, table_path(folder, name), SPECS[name])


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The frame's columns in declared order; refuses missing, extra or mistyped columns."""
    check_columns(df.schema, spec, "frame")
    return df.select(*spec.names)


def _local_part(uri: str) -> str:
    for prefix in ("file://", "file:"):
        if uri.startswith(prefix):
            uri = uri[len(prefix):]
    return uri.rstrip("/")


def write_table(df: DataFrame, path: str, spec: TableSpec, mode: str = "create") -> None:
    """Create, replace or append to a table holding exactly the declared columns.

    ``create`` fails if the table exists, ``replace`` swaps the whole content
    and ``append`` adds rows. Replacing a table the frame itself reads is
    refused, since Spark would delete its own input before reading it.
    """
    data = conform(df, spec)
    if mode == "create":
        # Spark's errorifexists mode fails when anything already exists at the path.
        data.write.mode("errorifexists").parquet(path)
    elif mode == "replace":
        target = _local_part(path)
        if any(_local_part(f).startswith(target) for f in data.inputFiles()):
            raise ValueError(f"cannot replace {path} with a frame that reads it; write a new path")
        data.write.mode("overwrite").parquet(path)
    elif mode == "append":
        data.write.mode("append").parquet(path)
    else:
        raise ValueError(f"unknown write mode {mode!r}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``, on whatever file system it names."""
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(stored)


def publish(spark: SparkSession, aside: str, path: str) -> None:
    """Rename what was written to ``aside`` to ``path``, where it appears at once and in full."""
    if table_exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (aside, path))
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"cannot rename {aside} to {path}")


def replace_published(spark: SparkSession, aside: str, path: str) -> None:
    """Put what was written to ``aside`` in the place of the table at ``path``.

    The table is away only between two renames, not while rows are written. Its
    earlier version stays beside it as ``<path>.old-<id>``, for readers that have
    begun and as a way back; remove it when neither is needed.
    """
    earlier = f"{path.rstrip('/')}.old-{uuid.uuid4().hex[:12]}"
    if not table_exists(spark, path):
        return publish(spark, aside, path)
    publish(spark, path, earlier)
    try:
        publish(spark, aside, path)
    except Exception:
        publish(spark, earlier, path)
        raise


def aside_of(path: str) -> str:
    """A fresh name next to ``path`` for what :func:`publish` moves there."""
    return f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"


def copy_once(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Write ``df`` as the table at ``path`` unless there is one; it appears there only when complete."""
    if table_exists(df.sparkSession, path):
        return
    aside = aside_of(path)
    write_table(df, aside, spec, "create")
    publish(df.sparkSession, aside, path)


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def literal_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small inline table built on the driver (catalogues and dictionaries)."""
    return spark.createDataFrame(rows, schema)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))

"""A lasting index of unique values, so that loads needn't compare with all stored rows again.

The index holds one row per stored username and email address with its folded
key, in a table bucketed on that key. A load shuffles its own few rows to these
buckets; the stored side is read where it lies.

The buckets are declared in the session's catalogue over the files at the
index's path, so any session can use it. Rows are only ever added: those of
users whose id is above the largest one indexed. A load that stopped before it
extended the index is therefore made up for by the next one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.functions.collation import ci_match, fold
from acctlake.operators.ids import max_id
from acctlake.schema import TableSpec

BUCKETS = 64


class KeyIndex:
    """The index at ``path`` of the unique string columns of a table.

    ``buckets`` can't be changed once an index is written; about one per 10
    million rows is enough.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec, buckets: int = BUCKETS):
        self.spark, self.spec, self.buckets = spark, spec, buckets
        self.name = f"unique_{spec.name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (clave STRING, columna STRING, valor STRING, {spec.primary_key} BIGINT) "
            f"USING parquet CLUSTERED BY (clave) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def extend(self, stored: DataFrame) -> None:
        """Add the values of rows whose id is above all indexed ones."""
        key = self.spec.primary_key
        new = stored.where(F.col(key) > max_id(self.rows(), key)) if self.rows().take(1) else stored
        values = F.explode(F.array(*(F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor")) for c in self.spec.unique)))
        entries = (
            new.select(key, values.alias("v"))
            .where("v.valor IS NOT NULL")
            .groupBy("v.columna", "v.valor")
            .agg(F.min(key).alias(key))
            .select(fold("valor").alias("clave"), "columna", "valor", key)
        )
        entries.repartition(self.buckets, "clave").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def taken(self, values: DataFrame) -> DataFrame:
        """The rows of ``values`` (``columna``, ``valor``) that equal an indexed value ignoring case and accents."""
        asked = values.withColumn("_clave", fold("valor"))
        indexed = self.rows().select("clave", F.col("columna").alias("_columna"), F.col("valor").alias("_valor"))
        equal = (F.col("_clave") == F.col("clave")) & (F.col("columna") == F.col("_columna")) & ci_match("valor", "_valor")
        return asked.join(indexed, equal, "left_semi").select(values.columns)

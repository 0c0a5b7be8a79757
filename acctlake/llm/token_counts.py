"""Document lengths in flat token files that have no index.

A flat file is nothing but token ids, with one reserved id after each document.
Files are cut into blocks and every block is searched for that id at once. A
document that crosses blocks gets its start from a running maximum over the
blocks before: the last separator seen so far.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from acctlake.llm.common import map_columns

BLOCK_BYTES = 4 << 20


def token_files(spark: SparkSession, path: str) -> DataFrame:
    """The flat files under ``path`` as rows of ``path`` and ``content``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def count_tokens(files: DataFrame, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file``, ``document`` (its place in the file, from 0), ``start``, ``n_tokens`` and ``closed`` of every document.

    ``start`` counts ids from the start of the file; ``n_tokens`` leaves out the
    separator. Ids after the last separator are a document that is not
    ``closed``. Two separators in a row enclose an empty document; an empty
    file has none. A file whose size is no multiple of ``id_bytes`` (1, 2, 4
    or 8, little-endian) ends in a broken id, which is left out.
    """
    block_ids = block_bytes // id_bytes
    size = F.floor(F.length("content") / id_bytes)
    blocks = files.withColumn("ids", size).filter("ids > 0").select(
        F.col("path").alias("file"),
        "ids",
        "content",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("ids") - 1, F.lit(block_ids).cast("long"))).alias("first"),
    ).select(
        "file",
        "ids",
        "first",
        F.substring(
            "content", (F.col("first") * id_bytes + 1).cast("int"), (F.least(F.lit(block_ids), F.col("ids") - F.col("first")) * id_bytes).cast("int")
        ).alias("block"),
    )

    def start():
        def step(rows):
            out = []
            for block, first, ids in zip(rows["block"], rows["first"], rows["ids"]):
                found = np.frombuffer(block, f"<u{id_bytes}")
                ends = np.flatnonzero(found == end_id) + first
                if first + len(found) == ids and found[-1] != end_id:
                    ends = np.append(ends, ids)  # the end of the file closes its last document
                out.append(ends)
            return {"file": rows["file"], "ids": rows["ids"], "first": rows["first"], "ends": out}

        return step

    found = map_columns(blocks, start, "file string, ids long, first long, ends array<long>", rows=4)
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.withColumns({
        "seen": F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1).cast("long")),
        "documents": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0).cast("long")),
    })
    starts = F.slice(F.concat(F.array("seen"), "ends"), F.lit(1), F.size("ends"))
    return stitched.select(
        "file", "ids", "documents", F.posexplode(F.arrays_zip(starts.alias("last"), F.col("ends").alias("end"))).alias("at", "span")
    ).select(
        "file",
        (F.col("documents") + F.col("at")).alias("document"),
        (F.col("span.last") + 1).alias("start"),
        (F.col("span.end") - F.col("span.last") - 1).alias("n_tokens"),
        (F.col("span.end") < F.col("ids")).alias("closed"),
    )

"""Plumbing shared by the streaming loads: sources, state folders, idempotent batch writes.

Each stream keeps its progress in a Structured Streaming checkpoint and its
results in tables written by ``foreachBatch``.  Every batch writes only
partitions named by its own batch id, with dynamic partition overwrite, so a
batch replayed after a restart replaces its own output instead of adding to
it.  Together with the checkpoint this makes each load exactly-once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_kept, null_safe_key
from ..session import shared_folder

# Bytes of input of one batch. Each batch costs several jobs, however small it is, so a backlog of
# many small files is taken in few batches.
BATCH_SIZE = 1 << 30
SEEN_SCHEMA = "file_name string, block bigint, taken bigint, lines bigint, batch_id bigint"


def state_folder(spark: SparkSession, stream: str, source_root: str) -> str:
    """Stable state folder of one stream over one source folder."""
    digest = hashlib.sha1(source_root.encode()).hexdigest()[:12]
    return shared_folder(spark, "streams", stream, digest)


def source_glob(path: str) -> str:
    """A glob that matches ``path`` itself, whether it is one file or a folder of parts."""
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, path: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The Parquet files of ``path`` as a stream; a batch takes files of up to ``batch_size`` bytes, and at least one."""
    schema = spark.read.parquet(path).schema
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_size)
            .parquet(source_glob(path)))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows under its ``batch_id`` partition, replacing a replayed batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def first_arrivals(spark: SparkSession, lines: DataFrame, batch_id: int, state: str) -> tuple[DataFrame, DataFrame]:
    """The lines of this batch that arrived in no earlier batch, each (file, line) once, in two parts.

    Which lines were taken is kept under ``state/seen``, as one row per batch and block of
    64 line numbers with a bit for each line.  These rows tell which blocks hold a line
    twice.  Lines of all other blocks are the first part, just as they came.  Only lines of
    such blocks, the second part, are shuffled and compared one by one.
    """
    bit = F.expr("shiftleft(1L, cast(line_no & 63 AS int))")
    block = F.shiftright("line_no", 6).alias("block")
    write_batch(lines.groupBy("file_name", block).agg(F.bit_or(bit).alias("taken"), F.count("*").alias("lines")),
                f"{state}/seen", batch_id)
    blocks = repeated_blocks(spark, batch_id, state)
    repeated = broadcast_kept(blocks.select(null_safe_key(["file_name", "block"]).alias("_key"), "before"))
    keyed = lines.withColumn("_key", null_safe_key(["file_name", block]))
    again = (keyed.join(repeated, "_key").dropDuplicates(["file_name", "line_no"])
             .where(F.coalesce(F.col("before").bitwiseAND(bit), F.lit(0)) == 0))
    return keyed.join(repeated, "_key", "left_anti").select(*lines.columns), again.select(*lines.columns)


def stage_first_arrivals(spark: SparkSession, lines: DataFrame, batch_id: int, state: str) -> DataFrame:
    """Store the :func:`first_arrivals` of this batch under ``state/lines``, for later batches too; returns them."""
    single, again = first_arrivals(spark, lines, batch_id, state)
    write_batch(single.unionByName(again), f"{state}/lines", batch_id)
    return staged_lines(spark, lines, state).where(F.col("batch_id") == batch_id).drop("batch_id")


def repeated_blocks(spark: SparkSession, batch_id: int, state: str) -> DataFrame:
    """Blocks of which a batch holds some line twice, or a line taken before; ``before`` has the bits of the latter."""
    now = F.col("batch_id") == batch_id
    blocks = (spark.read.schema(SEEN_SCHEMA).parquet(f"{state}/seen").where(F.col("batch_id") <= batch_id)
              .groupBy("file_name", "block")
              .agg(F.bit_or(F.when(now, F.col("taken"))).alias("taken"),
                   F.max(F.when(now, F.col("lines"))).alias("lines"),
                   F.coalesce(F.bit_or(F.when(~now, F.col("taken"))), F.lit(0)).alias("before")))
    twice = (F.col("lines") > F.bit_count("taken")) | (F.col("taken").bitwiseAND(F.col("before")) != 0)
    return blocks.where(F.col("lines").isNotNull() & F.coalesce(twice, F.lit(True)))


def staged_lines(spark: SparkSession, lines: DataFrame, state: str) -> DataFrame:
    """All lines stored under ``state/lines``, in the columns of ``lines``, with their ``batch_id``."""
    return spark.read.schema(f"{lines.schema.toDDL()}, batch_id bigint").parquet(f"{state}/lines")


def run_available(query_writer) -> None:
    """Run a stream over everything available now, then stop."""
    query = query_writer.trigger(availableNow=True).start()
    query.awaitTermination()

"""Continuous ingestion of CSV files landing in object storage.

Files arrive as a stream of (object_key, content, modified_at) rows: either
from the ``binaryFile`` source over a landing folder, or from a table of
object notifications that carries the bytes. The stream source records in
its checkpoint which input it has handed out, so a restarted query never
hands a file out twice. Each micro-batch runs the bronze load over the files
that have arrived, up to a number of bytes, so the fixed cost of a load doesn't
grow with the number of files. That load is idempotent per object path: a
micro-batch replayed after a failure finds its files already registered and
skips or resumes them.

Spark's file sources do not list zero-byte objects, so an empty delivery is
only seen through a notification table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.plans import ingest, store
from roadlake.session import prepare

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

#: Stored bytes of arrived files that one micro-batch takes.
BATCH_BYTES = 256 * 1024**2

ACTION_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def landing_files(spark: SparkSession, landing: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A stream of (object_key, content, modified_at) for files arriving below ``landing``.

    The object key is the path relative to the landing folder.
    """
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(landing)
    prefix = str(root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toString()).rstrip("/") + "/"
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .load(landing)
    )
    return stream.select(
        F.expr(f"substring(path, {len(prefix) + 1})").alias("object_key"),
        "content",
        F.col("modificationTime").alias("modified_at"),
    )


def notified_files(spark: SparkSession, folder: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A stream of (object_key, content, modified_at) rows from Parquet notification files."""
    from roadlake.contract import DELIVERY_SCHEMA

    return spark.readStream.schema(DELIVERY_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)


def _in_turns(files: DataFrame) -> list[DataFrame]:
    """The files of a micro-batch, those of one object path in turns, oldest first."""
    deliveries = files.groupBy("object_key").count().agg(F.max("count")).first()[0] or 0
    if deliveries <= 1:
        return [files]
    order = Window.partitionBy("object_key").orderBy("modified_at", F.sha2("content", 256))
    numbered = files.withColumn("_turn", F.row_number().over(order))
    return [numbered.where(F.col("_turn") == turn).drop("_turn") for turn in range(1, deliveries + 1)]


def run_file_ingest(
    spark: SparkSession,
    files: DataFrame,
    layer: ingest.RawLayer,
    work_folder: str,
) -> DataFrame:
    """Ingest every file the stream ``files`` has available and stop (an
    available-now trigger; a scheduler or a continuous trigger keeps it running).

    Returns one row per file: the action taken when it was first processed and
    the state of its batch now, as the bronze load reports it.
    """
    prepare(spark)
    actions_path = f"{work_folder}/actions"

    def each_batch(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        for turn, files in enumerate(_in_turns(batch.select("object_key", "content", "modified_at"))):
            admitted = ingest.load_files(session, files, layer, f"{work_folder}/epoch_{epoch:08d}/{turn:04d}", by_arrival=True)
            if turn == 0:  # holds every path; the first action is the one reported
                actions = admitted.select("object_key", "action", F.lit(epoch).cast("bigint").alias("epoch"))
                store.write_table(actions.coalesce(1), actions_path, append=True)

    query = (
        files.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{work_folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return file_ingest_result(spark, actions_path, layer)


def file_ingest_result(spark: SparkSession, actions_path: str, layer: ingest.RawLayer) -> DataFrame:
    """First recorded action per file joined to the current state of its batch."""
    actions = store.read_table(spark, actions_path, ACTION_SCHEMA)
    first = actions.groupBy("object_key").agg(F.min_by("action", "epoch").alias("action"))
    return ingest.ingest_result(first, layer)

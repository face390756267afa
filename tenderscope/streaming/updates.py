"""Keeping the landing table current from a stream of delta exports.

The stream reads delta-export files as they arrive. Every micro-batch is reduced
to the latest version per award and upserted into the landing table's update
store: one folder per batch id, written with overwrite, so a batch replayed after
a restart rewrites the same folder instead of adding a second copy. Structured
Streaming's checkpoint records which files each batch read and which batches
finished, so after a stop the job resumes where it left off, with no version
lost and none applied twice.

The landing table itself is the base export merged with every stored batch by
`merge_award_updates` (newest version wins, repeats have no effect). That merge
is order-free and idempotent, so batches may arrive in any size and order and
the table equals a one-shot merge of all updates. `compact_landing` writes the
merged table as a new base when the update store grows large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderscope import schema as S
from tenderscope.plans.pipelines import latest_versions, merge_award_updates
from tenderscope.sources.tables import path_exists


def _updates_path(landing_root: str) -> str:
    return f"{landing_root.rstrip('/')}/updates"


def _base_path(landing_root: str) -> str:
    return f"{landing_root.rstrip('/')}/base"


def init_landing(spark: SparkSession, base: DataFrame, landing_root: str) -> None:
    """Starts a landing table from a base export (stored as it is, with no export time)."""
    base.write.mode("overwrite").parquet(_base_path(landing_root))


def upsert_batch(batch: DataFrame, batch_id: int, landing_root: str) -> None:
    """Stores one micro-batch's latest version per award under its batch id (idempotent on replay)."""
    latest_versions(batch).write.mode("overwrite").parquet(f"{_updates_path(landing_root)}/batch_id={batch_id}")


def start_update_stream(
    spark: SparkSession,
    updates_source: str,
    landing_root: str,
    checkpoint_location: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Streams delta-export Parquet files from `updates_source` into the landing table.

    `updates_source` is a folder, such as a table of part files, or a path pattern. With
    `available_now`, the query reads what is there in micro-batches and stops; otherwise
    it keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(S.UPDATE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(updates_source)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: upsert_batch(df, bid, landing_root))
        .option("checkpointLocation", checkpoint_location)
        .queryName(f"award_updates_{abs(hash(landing_root)) % 10**8}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    """The current landing table: the base merged with every stored update batch."""
    base = spark.read.parquet(_base_path(landing_root))
    if path_exists(spark, _updates_path(landing_root)):
        stored = spark.read.schema(S.UPDATE_SCHEMA).parquet(_updates_path(landing_root)).select(*S.UPDATE_SCHEMA.fieldNames())
    else:
        stored = spark.createDataFrame([], S.UPDATE_SCHEMA)
    return merge_award_updates(base, stored).select(*S.MERGED_SCHEMA.fieldNames())


def compact_landing(spark: SparkSession, landing_root: str, new_root: str) -> None:
    """Writes the merged landing table as the base of a new landing root.

    Replaying old update batches onto it changes nothing, because the merge keeps a
    base version that is at least as new as an update.
    """
    read_landing(spark, landing_root).write.mode("overwrite").parquet(_base_path(new_root))

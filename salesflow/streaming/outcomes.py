"""Streaming call outcomes: validate submissions and keep each customer's latest.

Every delivery lands in a folder named after its content, so a new one under an old file
name is read and the same one again is not. One stream validates what has landed into the
outcome log and a quarantine. A second one reads the log and holds each customer's latest
outcome in Spark's keyed state, so a batch costs what its own rows cost; it writes only
the customers that it changed. Both write under the batch id: a batch that is replayed
after a stop overwrites its own output. Late submissions are never dropped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesflow.config import DEFAULT, Settings
from salesflow.jobs.outcomes import batch_id_of
from salesflow.plans import outcomes as oc
from salesflow.sources.lake import Lake, checkpoint_dir

SUBMISSION = "customer_id string, seller_name string, status string, comment string, as_of string, submitted_at timestamp"
OUTCOME = "customer_id bigint, seller_name string, status string, comment string, as_of date, submitted_at timestamp"


def _exists(spark: SparkSession, path: str) -> bool:
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file)


def land_delivery(submissions: DataFrame, folder: str) -> None:
    """Store a delivery, read from files, for the stream; one that has landed before adds nothing."""
    path = f"{folder}/incoming/delivery={batch_id_of(submissions)}"
    if not _exists(submissions.sparkSession, f"{path}/_SUCCESS"):
        columns = [F.col(c).cast(t).alias(c) for c, t in (f.split(" ") for f in SUBMISSION.split(", "))]
        submissions.select(*columns).write.mode("overwrite").parquet(path)


def _first() -> Column:
    """Orders outcomes as ``latest_order`` does, the latest being the smallest."""
    return F.struct(
        F.col("submitted_at").isNull(), -F.unix_micros("submitted_at"), "status", "comment", "seller_name", "as_of", "submitted_at"
    )


def _run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all that is there and stop."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run_outcome_stream(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    recorded_by: str = "outcome-stream",
    settings: Settings = DEFAULT,
    files_per_batch: int = 64,
) -> DataFrame:
    """Process everything that has landed in ``folder`` since the last run; returns the latest outcomes."""

    def record(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = oc.record_outcomes(batch, recorded_by, settings)
        accepted.write.mode("overwrite").parquet(f"{folder}/log/batch={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch_id}")

    def keep(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/latest/batch={batch_id}")

    files = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    landed = files.schema(SUBMISSION).parquet(f"{folder}/incoming/*")
    _run(landed.writeStream.foreachBatch(record), f"{checkpoint}/log")
    latest = files.schema(OUTCOME).parquet(f"{folder}/log/*").groupBy("customer_id").agg(F.min(_first()).alias("o"))
    outcome = latest.select(*[F.col(c if c == "customer_id" else f"o.{c}") for c in oc.OUTCOME_COLUMNS])
    _run(outcome.writeStream.outputMode("update").foreachBatch(keep), f"{checkpoint}/latest")
    return latest_state(spark, folder)


def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest outcome: the one that the last batch to change it wrote."""
    changes = spark.read.schema(f"{OUTCOME}, batch bigint").parquet(f"{folder}/latest")
    last = changes.groupBy("customer_id").agg(F.max_by(F.struct(*oc.OUTCOME_COLUMNS), "batch").alias("o"))
    return last.select("o.*")


def outcome_stream_latest(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stream the call submissions of ``root`` and return the latest outcome per customer."""
    tag = hashlib.sha256(root.encode()).hexdigest()[:12]
    folder = f"{Lake.of(spark).root}/stream/call_outcomes/source={tag}"
    land_delivery(spark.read.parquet(f"{root}/call_submissions.parquet"), folder)
    return run_outcome_stream(spark, folder, f"{checkpoint_dir(spark)}/streams/call_outcomes/source={tag}", settings=settings)

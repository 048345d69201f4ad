"""Scoring feature files as they arrive, and running metrics over the scored stream.

The scoring stream reads headed CSV files under the fixed stream schema, one file per
micro-batch, scores each row with a saved pipeline, and appends to a Parquet table whose
commit log makes restarts exactly-once (a restart from the checkpoint neither loses nor
repeats rows). The table can be read with ``spark.read`` while the stream runs.

The metrics stream reads that table as a stream and writes the confusion counts of every
micro-batch into its own ``batch_id`` partition, overwriting it: a replayed batch replaces
its own counts instead of adding to them. Totals are the sum over partitions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialframe.bands import DEFAULT, FeatureSpec
from trialframe.operators import classify as C
from trialframe.operators import metrics as M


def read_feature_stream(spark: SparkSession, source_dir: str, spec: FeatureSpec = DEFAULT,
                        files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame over headed CSV feature files with the typed stream schema."""
    return (spark.readStream.schema(spec.stream_schema())
            .option("header", True).option("enforceSchema", False)
            .option("maxFilesPerTrigger", files_per_trigger)
            .csv(source_dir))


def _trigger(writer, trigger_seconds: float | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds or 10} seconds")


def start_scoring_stream(spark: SparkSession, model_path: str, source_dir: str, sink_dir: str,
                         checkpoint_dir: str, trigger_seconds: float = 10, available_now: bool = False,
                         files_per_trigger: int = 1, query_name: str | None = None) -> StreamingQuery:
    """Score arriving feature files with a saved pipeline; append (trial_n, cue, label, prediction, probability)."""
    model = PipelineModel.load(model_path)
    scored = C.score(model, read_feature_stream(spark, source_dir, files_per_trigger=files_per_trigger),
                     ["trial_n", "cue"])
    w = (scored.writeStream.format("parquet").outputMode("append")
         .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    if query_name:
        w = w.queryName(query_name)
    return _trigger(w, trigger_seconds, available_now).start()


def start_metrics_stream(spark: SparkSession, predictions_dir: str, metrics_dir: str, checkpoint_dir: str,
                         trigger_seconds: float = 10, available_now: bool = False) -> StreamingQuery:
    """Per-batch confusion counts of the scored table, one idempotent partition per micro-batch."""
    schema = spark.read.parquet(predictions_dir).schema
    stream = spark.readStream.schema(schema).parquet(predictions_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = M.confusion_counts(batch, "prediction", "label", 1.0)
        (counts.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(metrics_dir))

    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(w, trigger_seconds, available_now).start()


def read_stream_metrics(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """Totals over all metric partitions so far: n, tp, fp, tn, fn, accuracy, auc_hard (one row)."""
    from pyspark.errors import AnalysisException
    try:
        parts = spark.read.parquet(metrics_dir)
    except AnalysisException:  # no micro-batch has finished yet
        parts = spark.createDataFrame([], "tp bigint, fp bigint, tn bigint, fn bigint")
    tot = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")])
    return tot.select(*M.confusion_ratio_columns())


def register_sink_view(spark: SparkSession, sink_dir: str, name: str) -> DataFrame:
    """Expose the scored rows committed so far as a temporary view for ``spark.sql``.

    The Parquet sink reads only files listed in its commit log, so a query sees whole
    micro-batches even while the stream is writing; re-register to pick up later batches.
    """
    df = spark.read.parquet(sink_dir)
    df.createOrReplaceTempView(name)
    return df

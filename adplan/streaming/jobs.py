"""Streaming jobs over stored tables."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.functions.text import clean_keyword
from adplan.operators import history as hist
from adplan.operators import planning
from adplan.operators.upsert import current_table, merge_latest
from adplan.plans.candidates import candidate_models
from adplan.plans.delivery import MODELS, fitted_model, predict
from adplan.plans.history import LOAD_KEYWORD_HISTORY_SQL
from adplan.plans.reach import SEGMENT_REACH_SQL
from adplan.plans.recommend import PLAN_COLUMNS, plan_from_candidates
from adplan.plans.requests import scoped_setups
from adplan.settings import checkpoint_dir, output_dir, source_tag
from adplan.sources import table_path
from adplan.sources.schemas import CAP_SAMPLES, KW_TARGETING, PACING_SAMPLES, PLAN_REQUESTS, SEG_REACH

#: Input of one batch, unless a number of files is given. Each batch costs a commit of
#: the whole state and new files, so a table of many small files is not read one by one.
BATCH_BYTES = 1 << 30

SEGMENT_REACH_SCHEMA = "tactic string, user_reach bigint, measured_at timestamp"


def _stream_folders(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """(progress, output) folders of a stream, the same in every application; one pair per source location."""
    folder = output_dir(spark, "streams", name, source_tag(source))
    return posixpath.join(folder, "progress"), posixpath.join(folder, "output")


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of the Parquet table at ``source``: a folder of files, or one file.

    A single file is streamed from its folder with a file-name filter, as
    file streams watch folders. A batch takes ``max_files`` files, or else
    ``BATCH_BYTES``, and always at least one file.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        folder, name = posixpath.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def keyword_history_stream(setups: DataFrame) -> DataFrame:
    """Streaming keyword history: copies dropped across all batches, arrays exploded, tactic attached.

    Copies share (line_item_id, setup_at), so that pair is the de-duplication
    key. No watermark bounds the state: a copy may arrive any time later and
    must still be dropped.
    """
    unique = setups.dropDuplicates(["line_item_id", "setup_at"])
    exploded = hist.explode_setups(unique, "keyword")
    return exploded.select(
        "line_item_id",
        "advertiser_id",
        "camp_category",
        "keyword",
        clean_keyword("keyword").alias("tactic"),
        "setup_at",
    )


def run_keyword_history(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Ingest every keyword setup file under ``source`` now available; returns the history table."""
    stream = read_stream(spark, source, KW_TARGETING, max_files)
    query = (
        keyword_history_stream(stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink).select(
        "line_item_id", "advertiser_id", "camp_category", "keyword", "tactic", "setup_at"
    )


def stream_keyword_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest keyword setups as a stream into the keyword history, surviving stops and late copies."""
    source = table_path(data_dir, "kw_targeting")
    checkpoint, sink = _stream_folders(spark, "keyword_history", source)
    return run_keyword_history(spark, source, sink, checkpoint)


def run_segment_reach_latest(
    spark: SparkSession, source: str, table_dir: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Upsert the current reach per segment from every measurement file under ``source``.

    Each micro-batch is merged into the versioned current table: a
    measurement replaces the stored one only when it is later. Merging is
    idempotent, so a replayed batch changes nothing.
    """
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(SEGMENT_REACH_SCHEMA)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select(F.col("user_segment").alias("tactic"), "user_reach", "measured_at")
        merge_latest(batch.sparkSession, rows, table_dir, schema, key="tactic", order="measured_at")

    stream = read_stream(spark, source, SEG_REACH, max_files)
    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, table_dir, schema)


def stream_segment_reach_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current reach per segment from segment measurements read as a stream."""
    source = table_path(data_dir, "seg_reach")
    checkpoint, table_dir = _stream_folders(spark, "segment_reach_latest", source)
    return run_segment_reach_latest(spark, source, table_dir, checkpoint)


def run_plan_requests(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    setups: DataFrame,
    warm: DataFrame,
    cold: DataFrame,
    max_files: int | None = None,
) -> DataFrame:
    """Answer every request under ``source`` from stored candidates; returns the plan table.

    Requests are de-duplicated by request_id across the whole stream (copies
    are equal in every column), routed against the known ids of ``setups``
    and planned from ``warm`` and ``cold`` candidates. Each batch writes its
    plans to its own folder, overwritten on replay.
    """
    # Read the history once, not in every batch.
    checkpoint_dir(spark)
    line_items, advertisers = (ids.checkpoint() for ids in hist.known_entities(setups))
    existing = hist.existing_tactics(setups, "keyword").checkpoint()
    warm, cold = warm.checkpoint(), cold.checkpoint()

    def answer(batch: DataFrame, batch_id: int) -> None:
        routed = planning.route_requests(planning.prepare_requests(batch), line_items, advertisers).persist()
        plans = plan_from_candidates(routed, warm, cold, existing)
        plans.write.mode("overwrite").parquet(posixpath.join(sink, f"batch={batch_id}"))
        routed.unpersist()

    stream = read_stream(spark, source, PLAN_REQUESTS, max_files)
    query = (
        stream.dropDuplicates(["request_id"])
        .writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_plans(spark, sink)


def read_plans(spark: SparkSession, sink: str) -> DataFrame:
    """All plans written so far by the request stream."""
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("route", T.StringType()),
            T.StructField("line_item_id", T.StringType()),
            T.StructField("advertiser_id", T.LongType()),
            T.StructField("pos", T.IntegerType()),
            T.StructField("tactic", T.StringType()),
            T.StructField("score", T.FloatType()),
            T.StructField("impression_provided", T.LongType()),
            T.StructField("cum_impression", T.LongType()),
            T.StructField("batch", T.LongType()),
        ]
    )
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema).select(*PLAN_COLUMNS)
    return spark.read.schema(schema).parquet(sink).select(*PLAN_COLUMNS)


def stream_plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer keyword plan requests as they arrive on a stream, from candidates fitted beforehand."""
    setups = scoped_setups(spark, data_dir, "keyword")
    fits = candidate_models(spark, data_dir, [("keyword", "warm"), ("keyword", "cold")])
    warm, cold = fits[("keyword", "warm")].candidates, fits[("keyword", "cold")].candidates
    source = table_path(data_dir, "plan_requests")
    checkpoint, sink = _stream_folders(spark, "plan_requests", source)
    return run_plan_requests(spark, source, sink, checkpoint, setups, warm, cold)


def run_delivery_predictions(
    spark: SparkSession,
    sources: dict[str, str],
    models: dict[str, PipelineModel],
    sink: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Score every sample file now available with fitted pipelines; returns the prediction table.

    ``sources`` and ``models`` are keyed by model name. All sources feed one
    query, whose file sink takes each batch once, also after a stop.
    """
    schemas = {"frequency_cap": CAP_SAMPLES, "front_loading": PACING_SAMPLES}
    parts = [
        predict(models[name], read_stream(spark, source, schemas[name], max_files)).select(F.lit(name).alias("model"), "*")
        for name, source in sorted(sources.items())
    ]
    query = (
        reduce(DataFrame.unionByName, parts)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("model string, sample_id bigint, x bigint, prediction double").parquet(sink)


def stream_delivery_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict frequency caps and front-loading for samples as they arrive, with models fitted beforehand."""
    sources = {name: table_path(data_dir, table) for name, table in MODELS.items()}
    models = {name: fitted_model(spark, data_dir, name) for name in MODELS}
    checkpoint, sink = _stream_folders(spark, "delivery_predictions", data_dir)
    return run_delivery_predictions(spark, sources, models, sink, checkpoint)


# Reference SQL: once the whole table has arrived, the streams equal the batch results.
STREAM_KEYWORD_HISTORY_SQL = LOAD_KEYWORD_HISTORY_SQL
STREAM_SEGMENT_REACH_LATEST_SQL = SEGMENT_REACH_SQL

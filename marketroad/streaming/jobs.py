"""Structured Streaming versions of the ingest and the running reports.

Sources are folders of Parquet files read with the declared schemas;
``file_glob`` picks one table's files out of a shared folder. Every query
keeps its progress (offsets and state) under ``checkpoint`` in the shared
folder, so a stopped query restarted on the same checkpoint resumes without
loss or double counting.

* The ingest deduplicates on ``row_id`` with streaming state and appends to a
  Parquet file sink, whose commit log makes each micro-batch land once. That
  state grows with the distinct ids: choose the RocksDB state store
  (``spark.sql.streaming.stateStore.providerClass``) for long-running ingests.
* Running aggregates keep one state row per group (street and hour, street,
  type, or month) and run in complete mode. Every micro-batch publishes the
  whole result as a new snapshot folder ``table/batch=<id>/attempt=<id>``;
  readers (:func:`read_running_table`) take a finished snapshot of the
  newest batch, so they never see a half-written result, and a replayed
  batch writes an equal snapshot beside the first. A query removes only the
  snapshots it wrote itself earlier in the same run. No watermark is set:
  late rows still update their groups.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketroad.functions.nulls import nan_to_null
from marketroad.functions.times import hour, parse_strict_time, weekday
from marketroad.session import list_folders, path_exists, remove_own_folder
from marketroad.operators.traffic import ALERT_TYPES, JAM_MEASURES, alert_type_columns, rank_streets
from marketroad.sources.tables import SCHEMAS

def read_stream(
    spark: SparkSession, source: str, name: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
    return query


def _trigger(writer, until_done: bool):
    return writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="10 seconds")


# ------------------------------------------------------------------ ingest


def ingest_jams(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
) -> list[StreamingQuery]:
    """Ingest the jam export into ``target`` (one row per distinct ``row_id``
    with a valid time, with the calendar columns) and ``quarantine`` (rows
    with a NULL or invalid time, once per ``row_id``).

    With ``until_done`` both queries process what has arrived and stop;
    otherwise they keep running. Returns the started queries.
    """
    raw = read_stream(spark, source, "jams", file_glob, max_files_per_trigger)
    parsed = raw.withColumn("_parsed", parse_strict_time(F.col("time")))
    cols = [F.col("_parsed").alias("time") if c == "time" else F.col(c) for c in raw.columns]
    valid = (
        parsed.where(F.col("_parsed").isNotNull())
        .select(*cols, weekday(F.col("_parsed")).alias("weekday"), hour(F.col("_parsed")).alias("hour"))
        .dropDuplicates(["row_id"])
    )
    invalid = parsed.where(F.col("_parsed").isNull()).drop("_parsed").dropDuplicates(["row_id"])
    queries = []
    for df, path, name in ((valid, target, "target"), (invalid, quarantine, "quarantine")):
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", os.path.join(checkpoint, name))
        )
        queries.append(_trigger(writer, until_done).start())
    return [_run(q, until_done) for q in queries]


# ------------------------------------------------------------------ running aggregates


def _publish_complete(
    aggregated: DataFrame, table: str, checkpoint: str, finish, until_done: bool
) -> StreamingQuery:
    """Run a complete-mode aggregation and publish ``finish(result)`` as a new
    snapshot under ``table`` after every micro-batch."""
    spark = aggregated.sparkSession
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(table, f"batch={batch_id:012d}", f"attempt={uuid.uuid4().hex}")
        finish(batch).write.mode("errorifexists").parquet(path)
        for older in written:
            remove_own_folder(spark, older)
        written[:] = [path]

    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return _run(_trigger(writer, until_done).start(), until_done)


def read_running_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished snapshot of a running-aggregate table."""
    for batch in reversed(list_folders(spark, table)):
        for attempt in list_folders(spark, os.path.join(table, batch)):
            path = os.path.join(table, batch, attempt)
            if path_exists(spark, os.path.join(path, "_SUCCESS")):
                return spark.read.parquet(path)
    raise FileNotFoundError(f"no finished snapshot under {table}")


def _valid_jams(spark: SparkSession, source: str, file_glob: str | None, max_files: int | None) -> DataFrame:
    raw = read_stream(spark, source, "jams", file_glob, max_files)
    parsed = raw.withColumn("_t", parse_strict_time(F.col("time")))
    return parsed.where(F.col("_t").isNotNull() & F.col("street").isNotNull())


def hourly_profile_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
) -> StreamingQuery:
    """Keep the street, weekday and hour jam profile current in ``table``."""
    jams = _valid_jams(spark, source, file_glob, max_files_per_trigger)
    agg = jams.groupBy("street", weekday(F.col("_t")).alias("weekday"), hour(F.col("_t")).alias("hour")).agg(
        *(F.avg(nan_to_null(F.col(m))).alias(m) for m in JAM_MEASURES)
    )

    def finish(df: DataFrame) -> DataFrame:
        any_value = F.lit(False)
        for m in JAM_MEASURES:
            any_value = any_value | F.col(m).isNotNull()
        return df.where(any_value)

    return _publish_complete(agg, table, checkpoint, finish, until_done)


def street_ranking_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    k: int = 10,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
) -> StreamingQuery:
    """Keep the ``k`` streets with the longest average jams current in ``table``.

    Streaming state holds the per-street means; each micro-batch ranks that
    (one row per street) result.
    """
    jams = read_stream(spark, source, "jams", file_glob, max_files_per_trigger).where(F.col("street").isNotNull())
    means = jams.groupBy("street").agg(*(F.avg(nan_to_null(F.col(m))).alias(m) for m in JAM_MEASURES))
    return _publish_complete(
        means, table, checkpoint, lambda df: rank_streets(df, "median_length", k), until_done
    )


def alert_pivot_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
) -> StreamingQuery:
    """Keep street-by-type totals of merged alert reports current in ``table``."""
    alerts = read_stream(spark, source, "alerts", file_glob, max_files_per_trigger)
    listed = [t for t, _ in ALERT_TYPES]
    agg = alerts.where(F.col("street").isNotNull() & F.col("type").isin(listed)).groupBy("street").agg(
        *alert_type_columns()
    )
    return _publish_complete(agg, table, checkpoint, lambda df: df, until_done)


def alert_type_counts_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
) -> StreamingQuery:
    """Keep the number of alert rows per type current in ``table``."""
    alerts = read_stream(spark, source, "alerts", file_glob, max_files_per_trigger)
    agg = alerts.where(F.col("type").isNotNull()).groupBy("type").agg(F.count(F.lit(1)).alias("alerts"))
    return _publish_complete(agg, table, checkpoint, lambda df: df, until_done)


def monthly_active_customers_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
) -> StreamingQuery:
    """Keep distinct buying customers per year and month current in ``table``.

    Each (year, month, customer) is kept once in deduplication state (a NULL
    customer too, so that a month whose orders all lack a customer shows 0);
    the per-month count then only sees first occurrences.
    """
    orders = read_stream(spark, source, "order_headers", file_glob, max_files_per_trigger)
    firsts = (
        orders.where(F.col("order_date").isNotNull())
        .select(
            F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month"), "customer_id"
        )
        .dropDuplicates(["year", "month", "customer_id"])
    )
    agg = firsts.groupBy("year", "month").agg(F.count("customer_id").alias("customers"))
    return _publish_complete(agg, table, checkpoint, lambda df: df, until_done)

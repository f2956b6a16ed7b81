"""Streaming ingest of landed payloads with exactly-once, restartable progress.

Payload files arriving in a folder are read with Structured Streaming. Each
valid results body is turned into its page of entry rows (an array, so a
body with no entries still counts). A streaming aggregation keyed by
``request_url`` keeps the page of the latest fetch (latest fetched_at, then
highest payload_id) in Spark's checkpointed state store; one key is one
page of the service, so the state per key is bounded. Copies of a payload
and late, out-of-order fetches therefore settle on the same answer.

Each micro-batch emits the keys it changed (update mode). ``foreachBatch``
writes them under ``pages/batch=<id>``, dealt by season into a fixed number of
folders, and rewrites the standings of the seasons they touch under
``standings/batch=<id>``. Writes are overwrites of
folders named by the batch id, so a batch replayed after a failure replaces
its own output; readers take, per key, the row of the latest batch. Invalid
bodies are appended by a second query to ``quarantine``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.expressions import lenient_int, lenient_number
from gridcast.session import path_exists
from gridcast.sources.payloads import RESULT_COLUMNS, parse_payloads
from gridcast.sources.tables import API_PAYLOADS

STANDING_KEYS = ["series", "season", "driverRef"]

#: Folders of a batch in the page log. Each holds the pages of many seasons, so the
#: number of files does not grow with the number of seasons.
SEASON_GROUPS = 64


def payload_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(API_PAYLOADS).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _entry(race, e, i):
    return F.struct(
        lenient_int(race["season"], 0).alias("season"),
        lenient_int(race["round"], 0).alias("round"),
        race["raceName"].alias("raceName"),
        race["Circuit"]["circuitId"].alias("circuitRef"),
        e["Driver"]["driverId"].alias("driverRef"),
        e["Constructor"]["constructorId"].alias("constructorRef"),
        lenient_int(e["grid"], 0).alias("grid"),
        lenient_int(e["position"], 0).alias("position"),
        lenient_number(e["points"], 0.0).alias("points"),
        (i + 1).cast("int").alias("entry_order"),
    )


def page_rows(parsed: DataFrame) -> DataFrame:
    """One row per valid results body with its entries as an array (possibly empty)."""
    races = F.coalesce(F.col("j.MRData.RaceTable.Races"), F.array())
    entries = F.flatten(
        F.transform(races, lambda r: F.transform(F.coalesce(r["Results"], F.array()), lambda e, i: _entry(r, e, i)))
    )
    return parsed.filter("valid").select(
        "request_url",
        "fetched_at",
        "payload_id",
        "series",
        "req_season",
        lenient_int(F.col("j.MRData.offset"), 0).alias("page_offset"),
        entries.alias("entries"),
    )


def latest_pages(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per request_url the page of the latest fetch."""
    pages = page_rows(parse_payloads(stream, "results"))
    order = F.struct("fetched_at", "payload_id")
    # A request names one series and season, so grouping by them as well keeps
    # one group per request and lets the page log be dealt by season.
    return pages.groupBy("request_url", "series", "req_season").agg(
        F.max(order).alias("version"),
        F.max_by(F.struct("payload_id", "series", "page_offset", "entries"), order).alias("page"),
    )


def _explode_pages(pages: DataFrame) -> DataFrame:
    rows = pages.select("page.payload_id", "page.series", "page.page_offset", F.explode("page.entries").alias("e"))
    return rows.select("payload_id", "series", "e.season", "e.round", "e.raceName", "e.circuitRef", "e.driverRef",
                       "e.constructorRef", "e.grid", "e.position", "e.points", "page_offset", "e.entry_order").select(*RESULT_COLUMNS)


def _latest_pages_of(log: DataFrame) -> DataFrame:
    w = Window.partitionBy("request_url").orderBy(F.col("batch").desc(), F.col("version").desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_pages(spark: SparkSession, out_root: str) -> DataFrame | None:
    """Per request, its page from the latest batch that changed it."""
    path = os.path.join(out_root, "pages")
    return _latest_pages_of(spark.read.parquet(path)) if path_exists(spark, path) else None


def read_ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """Flattened results of the latest fetch of every request seen so far."""
    pages = current_pages(spark, out_root)
    if pages is None:
        return spark.createDataFrame([], "payload_id long, series string, season int, round int, raceName string, circuitRef string, "
                                         "driverRef string, constructorRef string, grid int, position int, points double, page_offset int, entry_order int")
    return _explode_pages(pages)


def standings_of(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("driverRef").isNotNull()).groupBy(*STANDING_KEYS).agg(
        F.sum("points").alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count(F.lit(1)).alias("entries"),
    )


def read_standings(spark: SparkSession, out_root: str) -> DataFrame:
    """Season standings per driver: for each season, the rows of the latest batch that rewrote it."""
    path = os.path.join(out_root, "standings")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "series string, season int, driverRef string, points double, wins bigint, entries bigint")
    log = spark.read.parquet(path)
    latest = log.groupBy("series", "season").agg(F.max("batch").alias("batch"))
    return log.join(latest, ["series", "season", "batch"]).where("driverRef is not null").select(*STANDING_KEYS, "points", "wins", "entries")


def _write_batch(out_root: str):
    def fn(updates: DataFrame, batch_id: int) -> None:
        spark, path = updates.sparkSession, os.path.join(out_root, "pages")
        group = F.pmod(F.xxhash64("series", "req_season"), F.lit(SEASON_GROUPS)).cast("int")
        # Overwrite the folder of this batch id: a replayed batch replaces its own output.
        updates.withColumn("season_group", group).repartition("season_group").write.mode("overwrite").partitionBy("season_group").parquet(
            os.path.join(path, f"batch={batch_id}")
        )
        # From here on the written pages are read: each use of ``updates`` would run the aggregation again.
        log = spark.read.parquet(path)
        written = log.where(F.col("batch") == batch_id)
        groups = [r["season_group"] for r in written.select("season_group").distinct().collect()]
        # Only the folders that hold the seasons of this batch are read.
        log = log.where(F.col("season_group").isin(groups)).join(written.select("series", "req_season").distinct(), ["series", "req_season"], "left_semi")
        # Seasons of the pages that this batch brings and of those that it replaces.
        replaced = log.join(written.select("request_url").distinct(), "request_url", "left_semi")
        touched = _explode_pages(replaced).select("series", "season").distinct()
        # Pages of other requests may belong to a touched season, so its standings are recomputed
        # from all current rows of that season; other seasons keep their earlier standings.
        affected = _explode_pages(_latest_pages_of(log)).join(touched, ["series", "season"], "left_semi")
        # A row without a driver stands for each season, so that one left empty replaces its earlier standings.
        marks = touched.select("series", "season", F.lit(None).cast("string").alias("driverRef"))
        standings_of(affected).unionByName(marks, allowMissingColumns=True).write.mode("overwrite").parquet(
            os.path.join(out_root, "standings", f"batch={batch_id}")
        )

    return fn


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    checkpoint_root: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingest and quarantine queries; returns both handles."""
    stream = payload_stream(spark, source_dir, glob, max_files_per_trigger)
    pages = latest_pages(stream)
    w = pages.writeStream.outputMode("update").option("checkpointLocation", os.path.join(checkpoint_root, "pages")).foreachBatch(
        _write_batch(out_root)
    )
    bad = parse_payloads(stream).filter(~F.col("valid")).select("payload_id", "kind", "series", "request_url").dropDuplicates(["payload_id"])
    q = (
        bad.writeStream.outputMode("append")
        .format("parquet")
        .option("path", os.path.join(out_root, "quarantine"))
        .option("checkpointLocation", os.path.join(checkpoint_root, "quarantine"))
    )
    if available_now:
        w = w.trigger(availableNow=True)
        q = q.trigger(availableNow=True)
    return w.start(), q.start()


def run_ingest(spark: SparkSession, source_dir: str, out_root: str, checkpoint_root: str, glob: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> None:
    """Process everything available now, then stop."""
    for query in start_ingest(spark, source_dir, out_root, checkpoint_root, glob, max_files_per_trigger):
        query.awaitTermination()

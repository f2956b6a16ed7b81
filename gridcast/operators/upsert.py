"""Merge of flattened payload results into a season results table.

The table has one row per (series, season, round, driverRef, constructorRef);
NULL refs compare equal. The winner of a key is the row with the latest
fetch time, then the highest payload_id, then the lowest page_offset and
entry_order: a total order on the rows themselves, so merging the same
payloads again, or in any order, gives the same table.

A stored table is partitioned by season of a series. A merge reads and rewrites
only the seasons that its payloads touch.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RESULT_KEY = ["series", "season", "round", "driverRef", "constructorRef"]

STORED_COLUMNS = [
    *RESULT_KEY,
    "raceName",
    "circuitRef",
    "grid",
    "position",
    "points",
    "payload_id",
    "fetched_at",
    "page_offset",
    "entry_order",
]

STORED_SCHEMA = (
    "series string, season int, round int, driverRef string, constructorRef string, raceName string, circuitRef string, "
    "grid int, position int, points double, payload_id bigint, fetched_at timestamp_ntz, page_offset int, entry_order int, "
    "season_key string, version int"
)


def merge_results(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Union the stored rows with incoming ones and keep each key's winning row.

    The window partition is one entrant of one race, so no group grows with
    the table.
    """
    rows = incoming.select(*STORED_COLUMNS)
    if current is not None:
        rows = current.select(*STORED_COLUMNS).unionByName(rows)
    order = [F.col("fetched_at").desc(), F.col("payload_id").desc(), F.col("page_offset").asc(), F.col("entry_order").asc()]
    w = Window.partitionBy(*RESULT_KEY).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _versions(spark: SparkSession, root: str) -> list[int]:
    from gridcast.session import list_names, path_exists

    out = []
    for name in list_names(spark, root):
        if name.startswith("version=") and path_exists(spark, os.path.join(root, name, "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _season_key() -> Column:
    """Folder name of a season of a series, also where either is NULL or holds odd characters.

    Two seasons that share a name are rewritten together, which changes no row.
    """
    return F.concat(F.lit("s"), F.hex(F.xxhash64("series", "season")))


def _current_rows(spark: SparkSession, root: str, versions: list[int]) -> DataFrame:
    """Rows of every season in the last version that wrote it, with the season's key."""
    paths = [os.path.join(root, f"version={v}") for v in versions]
    stored = spark.read.schema(STORED_SCHEMA).option("basePath", root).parquet(*paths)
    # Folder names answer this; no data file is read.
    last = stored.groupBy("season_key").agg(F.max("version").alias("version"))
    return stored.join(last, ["season_key", "version"], "left_semi")


def read_stored(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored table as of the last committed merge, or None when there is none."""
    versions = _versions(spark, root)
    return _current_rows(spark, root, versions).select(*STORED_COLUMNS) if versions else None


def merge_into(spark: SparkSession, root: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into the table stored under ``root`` and commit it as a new version.

    A version holds the seasons that its merge touched; the others stay where
    they are. Versions are never modified, and one counts once Spark has written
    its success marker, so a failed run leaves the previous state current.
    """
    versions = _versions(spark, root)
    touched = None
    if versions:
        seasons = incoming.select(_season_key().alias("season_key")).distinct()
        touched = _current_rows(spark, root, versions).join(seasons, "season_key", "left_semi")
    merged = merge_results(touched, incoming).withColumn("season_key", _season_key())
    # Gathers a season into few files, and splits one that is too large for a task.
    merged = merged.hint("rebalance", "season_key")
    path = os.path.join(root, f"version={versions[-1] + 1 if versions else 0}")
    merged.write.mode("overwrite").partitionBy("season_key").parquet(path)
    return read_stored(spark, root)

"""Streaming jobs over a data folder: run the payload stream to completion and read its tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from gridcast.plans.payload_jobs import INGEST_PAYLOADS_SQL, PAYLOAD_CTE
from gridcast.session import ensure_checkpoint_dir, is_folder, table_path
from gridcast.streaming import payload_stream as PS

# The stream's final tables equal the batch ingest of the whole payload table.
STREAM_PAYLOAD_INGEST_SQL = INGEST_PAYLOADS_SQL

STREAM_LIVE_STANDINGS_SQL = "WITH " + PAYLOAD_CTE + """
SELECT series, season, driverRef, sum(points)::DOUBLE AS points, count(*) FILTER (WHERE position = 1)::BIGINT AS wins,
       count(*)::BIGINT AS entries
FROM ingested WHERE driverRef IS NOT NULL GROUP BY ALL
"""


def _run(spark: SparkSession, data_dir: str, root: str | None) -> str:
    base = root or os.path.join(ensure_checkpoint_dir(spark), f"payload-stream-{uuid.uuid4().hex}")
    # The table is a folder of part files or, when small, a single file.
    table = table_path(data_dir, "api_payloads")
    source, files = (table, "*.parquet") if is_folder(spark, table) else (data_dir, os.path.basename(table))
    PS.run_ingest(spark, source, os.path.join(base, "tables"), os.path.join(base, "progress"), glob=files)
    return os.path.join(base, "tables")


def stream_payload_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Flattened results after streaming every landed payload of ``data_dir``."""
    return PS.read_ingested(spark, _run(spark, data_dir, root))


def stream_live_standings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Driver season standings kept current by the payload stream."""
    return PS.read_standings(spark, _run(spark, data_dir, root))

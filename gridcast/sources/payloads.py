"""Landed result-service payloads: parse, quarantine, keep latest fetches, flatten.

Each landed row holds one JSON response body. Bodies are parsed once with
``from_json`` against one declared schema whose leaves are all text; a body
that is not valid JSON is caught by the parser's corrupt-record column and
quarantined instead of failing the job. Flattening uses ``posexplode`` so the
place of each entry in its list survives as ``entry_order``.

Choosing the latest fetch of each request runs on the flattened rows plus one
marker row per body (so a later fetch with no entries still replaces an
earlier one): one shuffle by ``request_url``, whose groups are single pages
and therefore bounded by the service's page size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.expressions import lenient_int, lenient_number

_ENTRY = T.StructType(
    [
        T.StructField("position", T.StringType()),
        T.StructField("grid", T.StringType()),
        T.StructField("points", T.StringType()),
        T.StructField("Driver", T.StructType([T.StructField("driverId", T.StringType())])),
        T.StructField("Constructor", T.StructType([T.StructField("constructorId", T.StringType())])),
    ]
)

_RACE = T.StructType(
    [
        T.StructField("season", T.StringType()),
        T.StructField("round", T.StringType()),
        T.StructField("raceName", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("Circuit", T.StructType([T.StructField("circuitId", T.StringType())])),
        T.StructField("Results", T.ArrayType(_ENTRY)),
        T.StructField("QualifyingResults", T.ArrayType(_ENTRY)),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "MRData",
            T.StructType(
                [
                    T.StructField("series", T.StringType()),
                    T.StructField("url", T.StringType()),
                    T.StructField("limit", T.StringType()),
                    T.StructField("offset", T.StringType()),
                    T.StructField("total", T.StringType()),
                    T.StructField(
                        "RaceTable",
                        T.StructType(
                            [
                                T.StructField("season", T.StringType()),
                                T.StructField("round", T.StringType()),
                                T.StructField("Races", T.ArrayType(_RACE)),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

RESULT_COLUMNS = [
    "payload_id",
    "series",
    "season",
    "round",
    "raceName",
    "circuitRef",
    "driverRef",
    "constructorRef",
    "grid",
    "position",
    "points",
    "page_offset",
    "entry_order",
]

QUALIFYING_COLUMNS = [
    "payload_id",
    "series",
    "season",
    "round",
    "raceName",
    "circuitRef",
    "driverRef",
    "constructorRef",
    "grid",
    "entry_order",
]

CALENDAR_COLUMNS = ["series", "season", "round", "raceName", "circuitRef", "date"]


def spread_for_parsing(payloads: DataFrame) -> DataFrame:
    """Spread payload rows over the cluster's cores when the scan yields fewer splits than cores.

    Bodies are large and parsing them is the costly step; a small landed
    file is a single split, which would parse every body in one task. Large
    inputs already arrive in many splits and are left as they are, so no
    shuffle of bodies is added at scale.
    """
    if payloads.isStreaming:
        return payloads
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() < cores:
        return payloads.repartition(cores)
    return payloads


def parse_payloads(payloads: DataFrame, kind: str | None = None) -> DataFrame:
    """Parse bodies; adds struct ``j`` and boolean ``valid``.

    A body is valid if it is one JSON value of any shape and nothing else: as the
    only element of an array, it parses and the array has one element. Fields of an
    unexpected type are NULL in ``j``, and a valid body without races is an empty page.
    """
    p = payloads if kind is None else payloads.filter(F.col("kind") == kind)
    p = spread_for_parsing(p)
    alone = F.concat(F.lit("["), "body", F.lit("]"))
    return p.select(
        "payload_id",
        "kind",
        "series",
        F.col("season").alias("req_season"),
        F.col("round").alias("req_round"),
        "request_url",
        "fetched_at",
        F.from_json("body", PAYLOAD_SCHEMA, {"allowSingleQuotes": "false"}).alias("j"),
        F.coalesce((F.json_array_length(alone) == 1) & F.try_parse_json(alone).isNotNull(), F.lit(False)).alias("valid"),
    )


def quarantine(payloads: DataFrame, kind: str | None = None) -> DataFrame:
    """Distinct payloads whose body is not valid JSON: (payload_id, kind, series, request_url)."""
    return (
        parse_payloads(payloads, kind)
        .filter(~F.col("valid"))
        .select("payload_id", "kind", "series", "request_url")
        .dropDuplicates(["payload_id"])
    )


def _result_rows(parsed: DataFrame, list_field: str = "Results", keep_marker: bool = False) -> DataFrame:
    """One row per race entry of each valid body; optional marker row per body.

    Marker rows (``entry_order`` NULL) exist so that a body without entries
    still takes part in choosing the latest fetch of its request.
    """
    races = parsed.filter("valid").select(
        "payload_id",
        "series",
        "req_season",
        "req_round",
        "request_url",
        "fetched_at",
        F.col("j.MRData.offset").alias("offset_text"),
        F.explode_outer("j.MRData.RaceTable.Races").alias("race"),
    )
    entries = races.select(
        "*",
        F.posexplode_outer(F.col(f"race.{list_field}")).alias("pos", "e"),
    )
    out = entries.select(
        "payload_id",
        "series",
        "req_season",
        "req_round",
        "request_url",
        "fetched_at",
        lenient_int(F.col("race.season"), 0).alias("season"),
        lenient_int(F.col("race.round"), 0).alias("round"),
        F.col("race.raceName").alias("raceName"),
        F.col("race.Circuit.circuitId").alias("circuitRef"),
        F.col("e.Driver.driverId").alias("driverRef"),
        F.col("e.Constructor.constructorId").alias("constructorRef"),
        lenient_int(F.col("e.grid"), 0).alias("grid"),
        lenient_int(F.col("e.position"), 0).alias("position"),
        lenient_number(F.col("e.points"), 0.0).alias("points"),
        lenient_int(F.col("offset_text"), 0).alias("page_offset"),
        F.when(F.col("e").isNotNull(), (F.col("pos") + 1).cast("int")).alias("entry_order"),
        F.col("race").isNotNull().alias("has_race"),
    )
    if not keep_marker:
        out = out.filter(F.col("entry_order").isNotNull())
    return out


def _latest_fetch(rows: DataFrame) -> DataFrame:
    """Keep rows of the latest fetch per request_url (ties: highest payload_id).

    Copies of one payload carry the same payload_id, so both survive here;
    callers drop them with a key that includes ``request_url``, which reuses
    this window's partitioning instead of shuffling again.
    """
    w = Window.partitionBy("request_url")
    latest = F.max(F.struct("fetched_at", "payload_id")).over(w)
    marked = rows.withColumn("_latest", latest)
    return marked.filter(F.struct("fetched_at", "payload_id") == F.col("_latest")).drop("_latest")


def flatten_results(payloads: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """Every valid results body, all fetches kept, one row per entry; payload copies once."""
    rows = _result_rows(parse_payloads(payloads, "results"))
    cols = RESULT_COLUMNS + (["fetched_at"] if with_fetched_at else [])
    return rows.dropDuplicates(["payload_id", "season", "round", "entry_order"]).select(*cols)


def ingest_results(payloads: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """Results of the latest valid fetch of each request, one row per entry, copies once."""
    rows = _result_rows(parse_payloads(payloads, "results"), keep_marker=True)
    kept = _latest_fetch(rows).filter(F.col("entry_order").isNotNull())
    kept = kept.dropDuplicates(["request_url", "payload_id", "season", "round", "entry_order"])
    cols = RESULT_COLUMNS + (["fetched_at"] if with_fetched_at else [])
    return kept.select(*cols)


def flatten_qualifying(payloads: DataFrame) -> DataFrame:
    """First race of the latest valid fetch of each qualifying request, one row per qualifier.

    season and round are the request's; a NULL race name becomes ''; grid is
    the qualifying position (missing or unparsable gives 0); repeats kept.
    """
    parsed = parse_payloads(payloads, "qualifying").filter("valid")
    first = parsed.select(
        "payload_id",
        "series",
        "req_season",
        "req_round",
        "request_url",
        "fetched_at",
        F.get(F.col("j.MRData.RaceTable.Races"), 0).alias("race"),
    )
    entries = first.select("*", F.posexplode_outer("race.QualifyingResults").alias("pos", "e"))
    rows = entries.select(
        "payload_id",
        "series",
        F.col("req_season").alias("season"),
        F.col("req_round").alias("round"),
        "request_url",
        "fetched_at",
        F.coalesce(F.col("race.raceName"), F.lit("")).alias("raceName"),
        F.col("race.Circuit.circuitId").alias("circuitRef"),
        F.col("e.Driver.driverId").alias("driverRef"),
        F.col("e.Constructor.constructorId").alias("constructorRef"),
        lenient_int(F.col("e.position"), 0).alias("grid"),
        F.when(F.col("e").isNotNull(), (F.col("pos") + 1).cast("int")).alias("entry_order"),
    )
    kept = _latest_fetch(rows).filter(F.col("entry_order").isNotNull())
    kept = kept.dropDuplicates(["request_url", "payload_id", "entry_order"])
    return kept.select(*QUALIFYING_COLUMNS)


def flatten_calendar(payloads: DataFrame) -> DataFrame:
    """One row per scheduled race of the latest valid fetch of each calendar request.

    ``date`` is the day's start without zone; text that is not a date (such as
    'TBC') gives NULL.
    """
    parsed = parse_payloads(payloads, "calendar").filter("valid")
    races = parsed.select(
        "payload_id",
        "series",
        "request_url",
        "fetched_at",
        F.explode_outer("j.MRData.RaceTable.Races").alias("race"),
    )
    rows = races.select(
        "payload_id",
        "series",
        "request_url",
        "fetched_at",
        lenient_int(F.col("race.season"), 0).alias("season"),
        lenient_int(F.col("race.round"), 0).alias("round"),
        F.col("race.raceName").alias("raceName"),
        F.col("race.Circuit.circuitId").alias("circuitRef"),
        F.try_to_timestamp(F.trim(F.col("race.date")), F.lit("yyyy-MM-dd")).cast("timestamp_ntz").alias("date"),
        F.col("race").isNotNull().alias("has_race"),
    )
    kept = _latest_fetch(rows).filter("has_race")
    kept = kept.dropDuplicates(["request_url", "payload_id", "season", "round"])
    return kept.select(*CALENDAR_COLUMNS)


def require_calendar(calendar: DataFrame, requests: DataFrame) -> None:
    """Raise when a requested (series, season) has no scheduled race in the calendar."""
    missing = requests.select("series", "season").distinct().join(
        calendar.select("series", "season").distinct(), ["series", "season"], "left_anti"
    )
    bad = [f"{r['series']} {r['season']}" for r in missing.orderBy("series", "season").collect()]
    if bad:
        raise ValueError("no races in the calendar for: " + ", ".join(bad))

"""Payload parsing edge cases on small bodies written here (the bodies are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from gridcast.operators import entries as E
from gridcast.sources import payloads as P
from gridcast.sources.tables import API_PAYLOADS


def _body(races, offset="0"):
    return json.dumps({"MRData": {"series": "s", "offset": offset, "RaceTable": {"season": "2025", "Races": races}}})


def _race(rnd, results=None, qualifying=None, date="2025-03-01"):
    r = {"season": "2025", "round": str(rnd), "raceName": f"R{rnd}", "date": date, "Circuit": {"circuitId": f"c{rnd}"}}
    if results is not None:
        r["Results"] = results
    if qualifying is not None:
        r["QualifyingResults"] = qualifying
    return r


def _frame(spark, rows):
    return spark.createDataFrame(rows, API_PAYLOADS)


def test_lenient_fields_and_quarantine(spark):
    entries = [
        {"grid": "", "points": "x", "Driver": {"driverId": "a"}, "Constructor": {"constructorId": "t"}},
        {"grid": "3", "position": "1", "points": "25", "Constructor": None},
    ]
    rows = [
        (1, "results", "s", 2025, None, "u1", dt.datetime(2025, 1, 1), _body([_race(1, entries)])),
        (2, "results", "s", 2025, None, "u2", dt.datetime(2025, 1, 1), '{"MRData": {"RaceTable": '),
        (1, "results", "s", 2025, None, "u1", dt.datetime(2025, 1, 1), _body([_race(1, entries)])),
    ]
    df = _frame(spark, rows)
    got = sorted(P.ingest_results(df).collect(), key=lambda r: r["entry_order"])
    assert [(r["driverRef"], r["constructorRef"], r["grid"], r["position"], r["points"]) for r in got] == [
        ("a", "t", 0, 0, 0.0),
        (None, None, 3, 1, 25.0),
    ]
    assert [r["payload_id"] for r in P.quarantine(df).collect()] == [2]


def test_later_fetch_replaces_page_even_when_empty(spark):
    e = [{"grid": "1", "position": "1", "points": "25", "Driver": {"driverId": "a"}, "Constructor": {"constructorId": "t"}}]
    rows = [
        (1, "results", "s", 2025, None, "u", dt.datetime(2025, 1, 1), _body([_race(1, e)])),
        (2, "results", "s", 2025, None, "u", dt.datetime(2025, 2, 1), _body([])),
        (3, "results", "s", 2025, None, "v", dt.datetime(2025, 1, 1), _body([_race(2, e)])),
    ]
    got = P.ingest_results(_frame(spark, rows)).collect()
    assert [r["payload_id"] for r in got] == [3]
    assert P.flatten_results(_frame(spark, rows)).count() == 2


def test_fallback_from_results_to_qualifying_to_carried(spark):
    e = [{"grid": "2", "position": "1", "points": "25", "Driver": {"driverId": "a"}, "Constructor": {"constructorId": "t"}},
         {"grid": "1", "position": "2", "points": "18", "Driver": {"driverId": "b"}, "Constructor": {"constructorId": "t"}}]
    q = [{"position": "1", "Driver": {"driverId": "b"}, "Constructor": {"constructorId": "t"}},
         {"position": "2", "Driver": {"driverId": "b"}, "Constructor": {"constructorId": "t"}}]
    rows = [
        (1, "results", "s", 2025, None, "u", dt.datetime(2025, 1, 1), _body([_race(1, e)])),
        (2, "qualifying", "s", 2025, 2, "q2", dt.datetime(2025, 1, 1), _body([_race(2, qualifying=q)])),
    ]
    df = _frame(spark, rows)
    results, qual = P.ingest_results(df), P.flatten_qualifying(df)
    targets = spark.createDataFrame([("s", 2025, 1, "R1", "c1"), ("s", 2025, 2, "R2", "c2"), ("s", 2025, 3, "R3", "c3")],
                                    "series string, season int, round int, raceName string, circuitRef string")
    sources = [("results", E.round_entries(results, targets)), ("qualifying", E.qualifying_entries(qual, targets)),
               ("carried", E.carried_entries(results, targets))]
    got = E.entries_with_fallback(sources).collect()
    by_round = {}
    for r in got:
        by_round.setdefault(r["round"], []).append(r["entry_source"])
    assert sorted(by_round[1]) == ["results", "results"]
    assert by_round[2] == ["qualifying", "qualifying"]
    assert sorted(by_round[3]) == ["carried", "carried"]
    stood = {(r["round"], r["driverRef"]): r for r in E.attach_standings(E.entries_with_fallback(sources), results).collect()}
    carried_a = stood[(3, "a")]
    assert carried_a["grid"] == 0.0 and carried_a["prev_points"] == 25.0 and carried_a["driver_prev_avg_finish"] == 1.0
    assert stood[(1, "a")]["driver_prev_avg_finish"] == 2.0


def test_errors_name_every_unresolved_target(spark):
    import pytest
    from pyspark.sql import functions as F

    from gridcast.plans import entry_jobs as EJ

    e = [{"grid": "1", "position": "1", "points": "25", "Driver": {"driverId": "a"}, "Constructor": {"constructorId": "t"}}]
    cal = {"MRData": {"series": "s", "offset": "0", "RaceTable": {"season": "2025", "Races": [
        _race(1, date="2025-03-01"), _race(2, date="2025-04-01"), _race(3, date="TBC")]}}}
    rows = [
        (1, "results", "s", 2025, None, "u", dt.datetime(2025, 1, 1), _body([_race(1, e)])),
        (2, "calendar", "s", 2025, None, "c", dt.datetime(2025, 1, 1), json.dumps(cal)),
    ]
    df = _frame(spark, rows)
    results, qual, calendar = P.ingest_results(df), P.flatten_qualifying(df), P.flatten_calendar(df)
    dims = (
        spark.createDataFrame([(1, "a"), (2, "a")], "driverId long, driverRef string"),
        spark.createDataFrame([(5, "t")], "constructorId long, constructorRef string"),
        spark.createDataFrame([(9, "c1")], "circuitId long, circuitRef string"),
    )
    targets = spark.createDataFrame([("s", 2024, 1), ("x", 2025, 2)], "series string, season int, round int")
    with pytest.raises(ValueError, match="s 2024 round 1, x 2025 round 2"):
        EJ.round_inputs_of(results, qual, targets, *dims)
    first = spark.createDataFrame([("s", 2025, 1, "R1", "c1")], "series string, season int, round int, raceName string, circuitRef string")
    with pytest.raises(ValueError, match="carry forward"):
        EJ.approximate_candidates_of(results, first, *dims)
    # Round 2 has no entrants, so it is replaced by the next race after as_of (round 2, carried);
    # a season without a calendar cannot be resolved.
    asked = spark.createDataFrame([("s", 2025, 2), ("s", 2026, 1)], "series string, season int, round int")
    as_of = F.lit(dt.datetime(2025, 3, 2)).cast("timestamp_ntz")
    with pytest.raises(ValueError, match="s 2026 round 1"):
        EJ.requested_round_inputs_of(calendar, results, qual, *dims, asked, as_of)
    ok = EJ.requested_round_inputs_of(calendar, results, qual, *dims, asked.filter("season = 2025"), as_of).collect()
    assert [(r["round"], r["requested_round"], r["entry_source"], r["driverId"], r["grid"]) for r in ok] == [(2, 2, "carried", 2, 0.0)]


def test_only_one_whole_json_value_is_valid(spark):
    # Made-up bodies: cut off, followed by text, in single quotes, and valid without any races.
    whole = _body([_race(1, results=[])])
    bodies = [whole, whole[:-4], whole + " trailing", whole.replace('"', "'"), '{"note": "nothing here"}', "", None]
    rows = [(k, "results", "s", 2025, None, f"u{k}", None, body) for k, body in enumerate(bodies)]
    frame = spark.createDataFrame(
        rows, "payload_id long, kind string, series string, season int, round int, request_url string, fetched_at timestamp_ntz, body string"
    )
    assert {r["payload_id"] for r in P.quarantine(frame).collect()} == {1, 2, 3, 5, 6}


def test_valid_json_of_any_shape_is_kept(spark):
    """Bodies made up for the test: only what is no JSON value, or more than one, is quarantined."""
    good = ["[]", "5", "null", "{}", '{"MRData": 3}', '{"MRData": {"RaceTable": {"Races": [{"season": "2020", "round": "1", "Results": "none"}]}}}']
    bad = ["", "{", "[1", "{} {}", "1, 2", "{'MRData': 1}", '{"MRData": {"RaceTable"', "text", "]["]
    rows = [(k, "results", "s", 2020, None, f"u{k}", None, body) for k, body in enumerate(good + bad)]
    columns = "payload_id long, kind string, series string, season int, round int, request_url string, fetched_at timestamp, body string"
    payloads = spark.createDataFrame(rows, columns)
    assert {r["payload_id"] for r in P.quarantine(payloads).collect()} == set(range(len(good), len(rows)))
    assert P.flatten_results(payloads).count() == 0

"""Hand-worked cases: small tables built here, expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.operators import entries as E
from gridcast.operators import history as H
from gridcast.operators import scores as S
from gridcast.operators.encoding import extend_vocabulary, label_encode
from gridcast.plans.training_jobs import group_eligibility_of


@pytest.fixture(scope="module")
def history(spark):
    races = spark.createDataFrame(
        [(1, "f", 2023, 1, 100, "A"), (2, "f", 2023, 2, 200, "B"), (3, "f", 2023, 3, 100, "A"), (4, "f", 2024, 1, 100, "A")],
        "raceId long, series string, year int, round int, circuitId long, name string",
    )
    drivers = spark.createDataFrame([(1, "alder"), (2, "birch"), (3, "cedar"), (4, None)], "driverId long, driverRef string")
    constructors = spark.createDataFrame([(10, "red"), (20, "blue")], "constructorId long, constructorRef string")
    circuits = spark.createDataFrame([(100, "north"), (200, "south")], "circuitId long, circuitRef string")
    results = spark.createDataFrame(
        [
            (1, 1, 1, 10, 1, 1, 25.0),
            (2, 1, 2, 10, 2, 2, 18.0),
            (3, 1, 3, 20, 0, 4, 12.0),
            (4, 2, 1, 10, 3, 4, 12.0),
            (5, 2, 2, 20, 1, 1, 25.0),
            (6, 2, 3, 20, 2, 2, 9.0),
            (7, 2, 3, 20, 4, 3, 7.5),
            (8, 3, 1, 10, 2, 2, None),
            (9, 3, 3, 20, 1, 1, 25.0),
            (10, 3, 4, 10, 5, 3, 15.0),
            (11, 4, 1, 10, 4, 1, 25.0),
            (12, 99, 1, 10, 1, 1, 25.0),
            (4, 2, 1, 10, 3, 4, 12.0),
        ],
        "resultId long, raceId long, driverId long, constructorId long, grid int, positionOrder int, points double",
    )
    return H.star_join(results, races, drivers, constructors, circuits)


# resultId: (W1..W6) worked out by hand; row 12 is an orphan and row 4 is landed twice.
EXPECTED_FORM = {
    1: (0, 0, 0, 1, 0, 0),
    2: (0, 0, 0, 2, 0, 0),
    3: (0, 0, 0, 1, 0, 0),
    4: (25, 1, 1, 1, 43, 1),
    5: (18, 0, 1, 2, 12, 0),
    6: (12, 0, 0, 4, 12, 0),
    7: (21, 0, 1, 3, 12, 0),
    8: (37, 1, 1, 2.5, 55, 1),
    9: (28.5, 0, 2, 3, 53.5, 1),
    10: (0, 0, 0, 5, 55, 1),
    11: (0, 0, 0, 4, 0, 0),
}


def test_season_form_matches_hand_worked_values(history):
    got = {r["resultId"]: tuple(r[c] for c in H.FORM_COLUMNS) for r in H.season_form(history).collect()}
    assert set(got) == set(EXPECTED_FORM)
    for rid, exp in EXPECTED_FORM.items():
        assert got[rid] == pytest.approx(exp), rid


def test_later_round_never_changes_earlier_form(history):
    before = {r["resultId"]: tuple(r[c] for c in H.FORM_COLUMNS) for r in H.season_form(history).collect()}
    changed = history.withColumn("points", F.when(F.col("round") == 3, F.lit(100.0)).otherwise(F.col("points")))
    after = {r["resultId"]: tuple(r[c] for c in H.FORM_COLUMNS) for r in H.season_form(changed).filter("round < 3").collect()}
    for rid, v in after.items():
        assert v == before[rid]


def test_vocabulary_append_keeps_codes_and_resort_reproduces_shift(spark):
    vocab = label_encode(spark.createDataFrame([("alder", "red", "north"), ("birch", "red", "north"), ("cedar", "red", "north")],
                                               "driverRef string, constructorRef string, circuitRef string"))
    new = spark.createDataFrame([("driver", "ash")], "kind string, value string")
    app = {r["value"]: r["code"] for r in extend_vocabulary(vocab, new, "append").filter("kind = 'driver'").collect()}
    assert app == {"alder": 0, "birch": 1, "cedar": 2, "ash": 3}
    res = {r["value"]: r["code"] for r in extend_vocabulary(vocab, new, "resort").filter("kind = 'driver'").collect()}
    assert res == {"alder": 0, "ash": 1, "birch": 2, "cedar": 3}


def _scores(spark, rows):
    return spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), "s", None, 2025, 1, "R", f"d{i}", i + 1, pos, p) for i, (pos, p) in enumerate(rows)],
        "run_id long, scored_at timestamp_ntz, series string, season int, year int, round int, raceName string, "
        "driverRef string, entry_order int, predicted_position double, raw_win_probability double",
    )


def test_normalise_and_rank(spark):
    got = S.finalise(_scores(spark, [(2.0, 0.6), (1.0, 0.2), (1.0, float("nan"))])).orderBy("entry_order").collect()
    assert [r["win_probability"] for r in got] == pytest.approx([0.75, 0.25, 0.0])
    assert [r["predicted_rank"] for r in got] == [3, 1, 2]
    assert all(r["season"] == 2025 for r in got)
    zero = S.finalise(_scores(spark, [(1.0, 0.0), (2.0, 0.0)])).collect()
    assert [r["win_probability"] for r in zero] == pytest.approx([0.5, 0.5])


def test_group_eligibility_thresholds(spark):
    rows = [("a", 0)] * 29 + [("b", 0)] * 30 + [("c", 0)] * 29 + [("c", 1)]
    df = spark.createDataFrame(rows, "raceName string, target int")
    got = {r["raceName"]: (r["position_model"], r["win_model"]) for r in group_eligibility_of(df).collect()}
    assert got == {"a": (False, False), "b": (True, False), "c": (True, True)}


def test_next_race_is_strictly_after_as_of(spark):
    cal = spark.createDataFrame(
        [("s", 2025, 1, "A", "a", dt.datetime(2025, 3, 1)), ("s", 2025, 2, "B", "b", dt.datetime(2025, 4, 1)),
         ("s", 2025, 3, "C", "c", None)],
        "series string, season int, round int, raceName string, circuitRef string, date timestamp_ntz",
    )
    noon = E.next_race(cal, F.lit(dt.datetime(2025, 3, 1, 12)).cast("timestamp_ntz")).collect()[0]
    assert noon["round"] == 2
    after = E.next_race(cal, F.lit(dt.datetime(2025, 12, 1)).cast("timestamp_ntz")).collect()[0]
    assert after["round"] == 3


def test_driver_form_drops_copies_in_the_order_of_its_window(spark, history):
    """An aggregate that drops the copies would sort all rows again and hold them twice in a task."""
    landed = spark.createDataFrame(history.collect() * 2, history.schema)
    form = H.season_form(landed)
    assert {r["resultId"]: tuple(r[c] for c in H.FORM_COLUMNS) for r in form.collect()} == EXPECTED_FORM
    assert form.count() == len(EXPECTED_FORM)
    assert "Aggregate" not in form._jdf.queryExecution().optimizedPlan().toString()

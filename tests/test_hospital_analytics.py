"""Hospital versions, nearest free ICU beds and the COVID forecast."""

from __future__ import annotations

import datetime as dt
import math
import random

from wardflow.operators.forecast import covid_forecast
from wardflow.operators.history import hospital_history
from wardflow.operators.nearby import nearest_free_icu
from wardflow.schemas import HHS_OWNED, HOSPITAL_SCHEMA, WEEKLY_SCHEMA

START = dt.date(2022, 1, 7)


def week(i: int) -> dt.date:
    return START + dt.timedelta(days=7 * i)


def test_history_versions(spark):
    # (hospital, week, file order, row, name, address); made-up details.
    lines = [
        ("a", 0, 1, 1, "One", None), ("a", 1, 1, 2, "One", None), ("a", 5, 2, 1, "One", None),
        ("a", 6, 2, 2, "one", None), ("a", 7, 2, 3, "One", None), ("a", 8, 2, 4, "One", "St"),
        ("a", 1, 2, 9, "late", None), ("a", 1, 3, 5, "skipped", None), ("a", 1, 3, 4, "One", None),
        ("b", 3, 1, 1, "B", "x"),
    ]
    rows = [(pk, week(w), f, -row, name, address, None, 1.0, None, "00001") for pk, w, f, row, name, address in lines]
    kind = "hospital_pk string, collection_week date, file int, neg_row int, hospital_name string, address string, longitude double, latitude double, fips_code string, zipcode string"
    found = hospital_history(spark.createDataFrame(rows, kind), ["file", "neg_row"])
    assert found.columns == ["hospital_pk", "valid_from", "valid_to", *HHS_OWNED, "n_weeks"]
    assert {(r.hospital_pk, r.valid_from, r.valid_to, r.hospital_name, r.address, r.n_weeks) for r in found.collect()} == {
        ("a", week(0), week(6), "One", None, 3),
        ("a", week(6), week(7), "one", None, 1),
        ("a", week(7), week(8), "One", None, 1),
        ("a", week(8), None, "One", "St", 1),
        ("b", week(3), None, "B", "x", 1),
    }


def km(a: tuple, b: tuple) -> float:
    (x, y), (u, v) = ([math.radians(c) for c in p] for p in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def nearest(spark, hospitals):
    places = [(pk, "N", None, lon, lat, None, "1") for pk, lon, lat, _, _ in hospitals]
    facts = [(START, *[None] * 4, beds, used, None, None, pk) for pk, _, _, beds, used in hospitals]
    found = nearest_free_icu(spark.createDataFrame(facts, WEEKLY_SCHEMA), spark.createDataFrame(places, HOSPITAL_SCHEMA)).collect()
    assert len(found) == len({r.hospital_pk for r in found})
    return {r.hospital_pk: (r.nearest_pk, r.distance_km and round(r.distance_km, 5)) for r in found}


def test_nearest_equals_all_pairs(spark):
    draw = random.Random(3)
    spots = [(draw.uniform(-180, 180), draw.uniform(-20, 75)) for _ in range(60)] + [(draw.gauss(-90, 0.2), draw.gauss(40, 0.2)) for _ in range(60)]
    # Across the date line, one spot used twice, and two hospitals equally far away.
    spots += [(179.99, 10.0), (-179.99, 10.0), (20.0, 5.0), (20.0, 5.0), (0.0, 0.0), (1.0, 0.0), (-1.0, 0.0)]
    hospitals = [(f"h{i:03}", *p, 10.0, draw.choice([9.0, 9.5, 2.0])) for i, p in enumerate(spots)]
    want = {}
    for pk, *p, _, used in hospitals:
        if used >= 9:
            far = min((round(km(p, q), 9), other) for other, *q, _, u in hospitals if other != pk and 10 - u >= 1)
            want[pk] = (far[1], round(far[0], 5))
    assert nearest(spark, hospitals) == want


def test_nearest_with_odd_places(spark):
    rows = [
        ("full", -80.0, 40.0, 10.0, 10.0),
        ("swapped", 41.0, -80.0, 10.0, 1.0),
        ("nowhere", None, 40.0, 10.0, 10.0),
        ("nan", float("nan"), 40.0, 10.0, 1.0),
        ("beyond", 500.0, 40.0, 10.0, 1.0),
        ("unknown", -80.0, 40.0, None, 1.0),
    ]
    assert nearest(spark, rows) == {"full": ("swapped", round(km((0, 40), (0, 41)), 5))}
    assert nearest(spark, rows[:1]) == {"full": (None, None)}


def series(spark, values: dict[str, list]):
    rows = [(s, week(i), v) for s, vs in values.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "state string, collection_week date, confirmed_covid_hospitalized_avg double")


def test_forecast_follows_a_trend_and_never_looks_ahead(spark):
    rising, falling = [10.0 * i for i in range(20)], [max(0.0, 90.0 - 10 * i) for i in range(20)]
    found = covid_forecast(series(spark, {"R": rising, "F": falling, "N": [None] * 20, "O": [5.0, *[None] * 19]}), week(19)).collect()
    assert len(found) == 3 * 2 * 4 and all(r.forecast >= 0 for r in found)
    ahead = {(r.origin, r.week): (r.forecast, r.actual) for r in found if r.state == "R"}
    assert ahead[week(15), week(17)] == (170.0, 170.0) and ahead[week(19), week(23)] == (230.0, None)
    # Other figures after the older origin leave its forecast as it is.
    other = covid_forecast(series(spark, {"R": rising[:16] + [0.0] * 4, "F": falling, "O": [5.0]}), week(19)).collect()
    old = [{(r.state, r.week, r.forecast) for r in rows if r.origin == week(15)} for rows in (found, other)]
    assert old[0] == old[1]

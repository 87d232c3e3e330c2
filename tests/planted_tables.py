"""A small, fully synthetic dataset with known signals for the models to learn, mixed with some dirty rows."""

import datetime as dt
import math
import random

from tests.odd_tables import EDGE_CASE_NAMES, EDGE_CASE_TIMES, NON_FINITE_VALUES

FIRST_DAY = dt.date(2022, 1, 1)
LAST_DAY = dt.date(2025, 1, 31)

# Case count multipliers, Monday to Sunday.
WEEKLY_SEASONALITY = (1.1, 1.0, 1.0, 1.2, 1.6, 0.7, 0.4)

# Sampling weight and centroid for each borough. Two names differ only by a trailing space, and one is empty.
BOROUGHS = {
    "Río": (5, 27.2, -108.2),
    "Río ": (3, 27.2, -108.6),
    "": (2, 27.6, -108.2),
    None: (1, 27.6, -108.6),
}

# Replacement values by column. Each dirty row has one column overwritten.
DIRTY_VALUES = {
    "fecha_hecho": [None, dt.date(1962, 1, 1)],
    "anio_hecho": [None, 2015],
    "hora_hecho": EDGE_CASE_TIMES,
    "latitud": NON_FINITE_VALUES,
    "longitud": NON_FINITE_VALUES,
    "delito": [None, "", "UNKNOWN"],
    "categoria_delito": EDGE_CASE_NAMES,
    "alcaldia_hecho": EDGE_CASE_NAMES,
}


def _is_holiday(day: dt.date) -> bool:
    """Return whether the date is the second Monday of an even-numbered month."""
    return day.month % 2 == 0 and day.weekday() == 0 and 8 <= day.day <= 14


def _sample_case_count(rng: random.Random, day: dt.date) -> int:
    baseline = 10 + 2 * math.sin((day - FIRST_DAY).days / 60)
    expected_count = (
        baseline * WEEKLY_SEASONALITY[day.weekday()] * (0.3 if _is_holiday(day) else 1)
    )
    return max(1, round(rng.gauss(expected_count, 2)))


def _make_case(rng: random.Random, case_id: int, day: dt.date) -> dict:
    """Generate a case whose offence is usually determined by its borough and time of day (AM or PM)."""
    (borough,) = rng.choices(
        list(BOROUGHS), [weight for weight, _, _ in BOROUGHS.values()]
    )
    _, lat, lon = BOROUGHS[borough]
    hour = rng.randrange(24)
    offence = (
        2 * list(BOROUGHS).index(borough) + hour // 12
        if rng.random() < 0.8
        else rng.randrange(12)
    )
    case = {
        "carpeta_id": case_id,
        "anio_hecho": day.year,
        "fecha_hecho": day,
        "hora_hecho": f"{hour:02d}:15:00",
        "delito": f"offence {offence}",
        "categoria_delito": "usual",
        "latitud": rng.gauss(lat, 0.05),
        "longitud": rng.gauss(lon, 0.05),
        "alcaldia_hecho": borough,
        "alcaldia_catalogo": borough,
    }
    if rng.random() < 0.05:
        column = rng.choice(list(DIRTY_VALUES))
        case[column] = rng.choice(DIRTY_VALUES[column])
    return case


def _make_trip(rng: random.Random, trip_id: int) -> dict:
    """Generate a taxi trip. High tips are more likely during rush hours and on long trips."""
    pickup = dt.datetime(2024, 1, 1 + rng.randrange(28), rng.randrange(24))
    distance = rng.uniform(0, 20)
    odds = math.exp(3.5 * (pickup.hour in (7, 8, 9, 17, 18, 19)) + distance / 10 - 3)
    trip = {
        "tpep_pickup_datetime": pickup,
        "passenger_count": rng.randrange(5),
        "trip_distance": (
            distance if rng.random() < 0.97 else rng.choice(NON_FINITE_VALUES)
        ),
        "trip_duration": rng.randrange(60),
        "high_tip": int(rng.random() < odds / (1 + odds)),
    }
    null_override = {rng.choice(list(trip)): None} if rng.random() < 0.05 else {}
    return {"trip_id": trip_id} | trip | null_override


def _make_intake_rows(rng: random.Random, first_id: int) -> list[dict]:
    """Generate cases after ``LAST_DAY``, including duplicates. Every tenth case comes from an unseen office."""
    cases = [
        _make_case(rng, first_id + i, LAST_DAY + dt.timedelta(1 + i // 20))
        for i in range(500)
    ]
    cases[::10] = [case | {"fiscalia": "a new office"} for case in cases[::10]]
    return cases + cases[:50]


def make_synthetic_tables() -> dict[str, list[dict]]:
    """Generate 3,000 trips and about 11,000 cases with weekly seasonality, a slow cycle, holiday dips and duplicates."""
    rng = random.Random(13)
    calendar = [
        FIRST_DAY + dt.timedelta(offset)
        for offset in range((LAST_DAY - FIRST_DAY).days + 1)
    ]
    case_dates = [day for day in calendar for _ in range(_sample_case_count(rng, day))]
    cases = [_make_case(rng, case_id, day) for case_id, day in enumerate(case_dates)]
    rule = {
        "holiday_name": "feast",
        "weekday_no": 2,
        "week_no": 2,
        "first_year": 2000,
        "every_years": 1,
    }
    return {
        "case_files": cases + rng.sample(cases, 200),
        "holiday_rules": [
            rule | {"rule_id": month, "month_no": month} for month in range(2, 13, 2)
        ],
        "taxi_trips": [_make_trip(rng, trip_id) for trip_id in range(3_000)],
        "case_intake": _make_intake_rows(rng, first_id=len(cases)),
    }

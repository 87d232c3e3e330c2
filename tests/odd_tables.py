"""Small test datasets with edge-case rows. All values, including the malformed text, are synthetic."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.sources.schemas import CASE_FILES, RUN_METRICS, TABLES

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

# Names that differ only in case, whitespace or Unicode normalization form, collide with headers and labels,
# or sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "UNKNOWN",
        "Otros",
        "null",
        "total",
        "FECHA",
        "a.b`c",
        "#note",
        "\\",
    ),
    *("Río", "Río", "río", "Río ", "～", "\U0001f600"),
    *('say "hi", twice', "two\nlines", '\n"\n', ",\n" + "," * 20 + "\n,"),
]
EDGE_CASE_TIMES = [
    *(None, "", "NA", "12:30", "24:00:00", "9:5:3", "06:59:59", "7:00:60"),
    *(" 8:00:00", "19:00:00\n", "٣:00:00"),
]


def write_data_dir(
    data_dir: Path, tables: dict[str, list[dict]], n_files: int = 3
) -> str:
    """Write every table in ``TABLES`` as a directory of Parquet files. Tables not provided are written empty."""
    for name, schema in TABLES.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(n_files):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::n_files], to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, data_dir / f"{name}.parquet/{part}.parquet")
    return str(data_dir)


def _make_case(rng: random.Random, case_id: int) -> dict:
    def sample_name(*regular_names: str) -> str | None:
        return rng.choice(regular_names if rng.random() < 0.6 else EDGE_CASE_NAMES)

    def sample_date() -> dt.date | None:
        edge_case_dates = [
            None,
            dt.date(1500, 3, 1),
            dt.date(2015, 12, 31),
            dt.date(2020, 2, 29),
            dt.date(2021, 1, 1),
        ]
        return (
            rng.choice(edge_case_dates)
            if rng.random() < 0.06
            else dt.date(2023, 5, 1) + dt.timedelta(rng.randrange(300))
        )

    def sample_coordinate(base: float) -> float | None:
        return (
            rng.choice(NON_FINITE_VALUES)
            if rng.random() < 0.06
            else base + rng.randrange(101) / 100
        )

    defaults = {field.name: sample_name("usual") for field in CASE_FILES}
    return defaults | {
        "carpeta_id": case_id,
        "anio_inicio": rng.choice([None, 2016, 2024, -5]),
        "anio_hecho": rng.choice([None, 2015, 2016, 2023, 2024, 2024]),
        "fecha_inicio": sample_date(),
        "fecha_hecho": sample_date(),
        "hora_hecho": rng.choice(
            [*EDGE_CASE_TIMES, *(f"{hour}:30:00" for hour in range(24))]
        ),
        "delito": sample_name("theft", "theft", "fraud"),
        "latitud": sample_coordinate(27),
        "longitud": sample_coordinate(-108),
    }


def csv_field(text: str) -> str:
    """Format text as a CSV field, quoting it only when necessary."""
    return '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text


def to_csv_record(case: dict) -> str:
    """Serialize a case as a well-formed CSV record."""
    return ",".join(
        csv_field("" if case.get(name) is None else str(case[name]))
        for name in CASE_FILES.names
    )


def _make_csv_rows(rng: random.Random) -> list[dict]:
    parsing_edge_cases = {
        "carpeta_id": ["9223372036854775808", "-7", "+7", " 7", "7.0", "007"],
        "anio_hecho": ["2147483648", "NA", "2016\n", "-"],
        "latitud": ["27,5", "1e3", ".5", "5.", "-0.0", "9" * 30],
        "fecha_inicio": [
            "2023-02-29",
            "01/02/2023",
            "2023-1-2",
            "0000-01-01",
            "2023-01-02 ",
        ],
    }
    corruptions = [
        lambda text: text[: rng.randrange(len(text))],
        lambda text: text + ",extra",
        lambda text: text + ',"never closed',
        lambda text: text + "\n",
        lambda text: 'stray"quote' + text,
        lambda text: "Page 1 of 9",
        lambda text: "",
    ]
    records = [("header only.csv", 0, ",".join(CASE_FILES.names))]
    for i in range(1, 400):
        case = _make_case(rng, i)
        if rng.random() < 0.3:
            column = rng.choice(list(parsing_edge_cases))
            case[column] = rng.choice(parsing_edge_cases[column])
        text = (
            rng.choice(corruptions)(to_csv_record(case))
            if rng.random() < 0.2
            else to_csv_record(case)
        )
        records.append((rng.choice(["a.csv", "A.csv", "../b"]), i, text))
    return [
        dict(zip(TABLES["case_csv"].names, (i, *record)))
        for i, record in enumerate(records)
    ]


def _random_timestamp(rng: random.Random) -> dt.datetime:
    return dt.datetime(2025, 3, 30, 2, 30) + dt.timedelta(days=rng.randrange(4))


def _runs(rng: random.Random) -> list[dict]:
    def sample_loss_history() -> list[dict | None] | None:
        n_epochs = rng.randrange(45)
        losses = [
            (
                rng.choice(NON_FINITE_VALUES)
                if rng.random() < 0.2
                else rng.randrange(30) / 8
            )
            for _ in range(n_epochs)
        ]
        epochs = [{"loss": 1.0, "val_loss": loss} for loss in losses]
        return rng.choice([None, [], [None] * 20 + epochs, epochs, epochs, epochs])

    return [
        {
            "run_id": run_id,
            "study_id": rng.randrange(40),
            "model_name": rng.choice(
                ["mlp", "cnn", "lstm", "gru", "autoencoder", "GRU", "lstm "]
            ),
            "finished_at": _random_timestamp(rng),
            "params_json": rng.choice([None, "{}", '{"width": 3}']),
            "num_parameters": rng.choice([None, 0, 10, 10, 20, 20]),
            "num_epochs_trained": rng.choice([None, 3, 9]),
            **{
                metric: rng.choice([*NON_FINITE_VALUES, 0.0, -0.5, *[0.25, 0.5] * 6])
                for metric in RUN_METRICS
            },
            "epoch_losses": sample_loss_history(),
        }
        for run_id in range(400)
    ]


def _weights(rng: random.Random) -> list[dict]:
    """Generate sparse network weights with duplicate connections, non-contiguous unit indices and an extra layer."""
    return [
        {
            "weight_id": weight_id,
            "network_name": rng.choice(["next_day", "autoencoder", "Next_Day"]),
            "layer_no": rng.randint(1, 4),
            "from_unit": rng.choice([-1, 0, 1, 2, 4, 5, 6, 29, 30, 10**6]),
            "to_unit": rng.choice([0, 1, 2, 5, 6, 10**6]),
            "weight": rng.randrange(-8, 9) / 16,
        }
        for weight_id in range(600)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, non-finite numbers, adversarial text and a hot key in a third of case rows."""
    rng = random.Random(seed)

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 10), len(rows) + len(rows) // 10
        )

    day = dt.date(2024, 1, 9)
    hot_key_case = _make_case(rng, 0) | {
        "fecha_inicio": day,
        "fecha_hecho": day,
        "latitud": 27.5,
        "longitud": -107.5,
    }
    rules = [
        (1, 1, None, None, 2000, None, 1),
        (1, None, 2, 1, 2024, 2024, 1),
        (2, 29, None, None, 1400, None, 1),
        (3, 1, 7, 5, 1500, 1500, 9),
        (6, None, 6, 5, 2021, None, 2),
        (7, None, 1, None, 2000, None, 1),
        (8, 8, None, None, 2000, None, 0),
        (8, 9, None, None, 2000, None, -1),
        (9, 31, None, None, 2000, None, 1),
        (10, None, 8, 1, 2000, None, 1),
        (11, None, 3, 0, 2000, None, 1),
        (12, 1, None, None, 2024, 2000, 1),
        (13, 1, None, None, 2000, None, 1),
    ]
    return {
        "case_files": shuffle_with_duplicates(
            [_make_case(rng, case_id) for case_id in range(1, 1500)]
            + [hot_key_case] * 750
        ),
        "case_csv": _make_csv_rows(rng),
        "case_revisions": shuffle_with_duplicates(
            [
                {
                    "revision_id": revision_id,
                    "revised_at": _random_timestamp(rng),
                    "withdrawn": rng.random() < 0.3,
                }
                | _make_case(rng, rng.randrange(-40, 80))
                for revision_id in range(300)
            ]
        ),
        "boroughs": [
            {"alcaldia": name, "zona": rng.choice([None, "Sur"])}
            for name in ["unused", *EDGE_CASE_NAMES[1:13]]
        ],
        "holiday_rules": [
            dict(zip(TABLES["holiday_rules"].names, (rule_id, "feast", *rule)))
            for rule_id, rule in enumerate(rules)
        ],
        "taxi_trips": [
            {
                "trip_id": trip_id,
                "tpep_pickup_datetime": rng.choice(
                    [None, *[dt.datetime(2024, 1, 1 + trip_id % 5, trip_id % 12)] * 9]
                ),
                "passenger_count": rng.choice([None, 0, 1, 2, 3, 6]),
                "trip_distance": rng.choice([*NON_FINITE_VALUES, *range(20)]),
                "fare_amount": rng.choice(
                    [*NON_FINITE_VALUES, 0.0, -10.0, 10.0, 10.0, 15.0]
                ),
                "tip_amount": rng.choice(
                    [*NON_FINITE_VALUES, -3.0, 0.0, 1.0, 1.5, 2.0, 3.0]
                ),
                "high_tip": rng.choice([None, 2, 0, 0, 0, 1, 1, 1]),
                "trip_duration": rng.choice([None, *[7] * 9]),
            }
            for trip_id in range(900)
        ],
        "issued_forecasts": shuffle_with_duplicates(
            [
                {
                    "forecast_id": forecast_id,
                    "model_name": (
                        rng.choice(["lstm", "gru", "gru", "GRU"])
                        if forecast_id
                        else "lone"
                    ),
                    "colonia": rng.choice(
                        ["usual", "usual", "unknown to the cases", "", "Río"]
                    ),
                    "fecha": dt.date(2024, 2, 10)
                    + dt.timedelta(rng.randrange(30) if forecast_id else 0),
                    "prediction": (
                        rng.choice(
                            [*NON_FINITE_VALUES, *(step / 4 for step in range(-2, 20))]
                        )
                        if forecast_id
                        else 1.0
                    ),
                    "issued_at": _random_timestamp(rng),
                }
                for forecast_id in range(900)
            ]
        ),
        "class_scores": shuffle_with_duplicates(
            [
                {
                    "score_id": score_id,
                    "model_name": (
                        rng.choice(["mlp", "mlp", "MLP"]) if score_id else "lone"
                    ),
                    "true_class": rng.choice([None, *range(-1, 14)]) if score_id else 0,
                    "probabilities": rng.choice(
                        [None, [], [0.5, rng.choice(NON_FINITE_VALUES)]]
                        * bool(score_id)
                        + [
                            rng.choices(
                                [-0.25, -0.0, 0.0, 0.25, 0.5, 2.0],
                                k=rng.choice([3, 13, 15]),
                            )
                        ]
                        * 20
                    ),
                }
                for score_id in range(500)
            ]
        ),
        "model_runs": shuffle_with_duplicates(_runs(rng)),
        "network_weights": _weights(rng),
    }


def make_constant_tables() -> dict[str, list[dict]]:
    """Generate tables whose non-ID columns are constant or null, so every range and standard deviation is zero."""
    day = dt.date(2024, 1, 9)
    timestamp = dt.datetime(2024, 1, 9, 8)
    case = {
        "anio_hecho": 2024,
        "fecha_hecho": day,
        "alcaldia_hecho": "only",
        "latitud": 27.1,
        "longitud": -108.3,
    }
    trip = {
        "tpep_pickup_datetime": timestamp,
        "passenger_count": 1,
        "trip_distance": 0.1,
        "trip_duration": 3,
    }
    return {
        "case_files": [
            case | {"carpeta_id": case_id, "colonia_catalogo": "only"}
            for case_id in range(37)
        ],
        "case_revisions": [
            {
                "revision_id": 1,
                "revised_at": timestamp,
                "withdrawn": True,
                "carpeta_id": 99,
            }
        ],
        "taxi_trips": [trip | {"trip_id": trip_id} for trip_id in range(37)],
        "model_runs": [
            {"run_id": 1, "study_id": 1, "model_name": "gru", "finished_at": timestamp}
        ],
    }

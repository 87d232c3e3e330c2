"""Schema definitions for the case register's tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

CASE_ID = "carpeta_id"
OPENED_DATE = "fecha_inicio"
EVENT_DATE = "fecha_hecho"
LATITUDE, LONGITUDE = "latitud", "longitud"
OFFENCE = "delito"
CATEGORY = "categoria_delito"
OFFICE = "fiscalia"
BOROUGH = "alcaldia_catalogo"
TYPED_BOROUGH = "alcaldia_hecho"
NEIGHBOURHOOD = "colonia_catalogo"
TYPED_NEIGHBOURHOOD = "colonia_hecho"
PARTITION_YEAR = "anio_parte"


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CASE_FILES = build_schema(
    carpeta_id=LONG,
    anio_inicio=INT,
    mes_inicio=TEXT,
    fecha_inicio=DATE,
    hora_inicio=TEXT,
    anio_hecho=INT,
    mes_hecho=TEXT,
    fecha_hecho=DATE,
    hora_hecho=TEXT,
    delito=TEXT,
    categoria_delito=TEXT,
    competencia=TEXT,
    latitud=DOUBLE,
    longitud=DOUBLE,
    alcaldia_hecho=TEXT,
    alcaldia_catalogo=TEXT,
    colonia_hecho=TEXT,
    colonia_catalogo=TEXT,
    fiscalia=TEXT,
    agencia=TEXT,
    unidad_investigacion=TEXT,
)

RUN_METRICS = (
    "test_loss",
    "test_accuracy",
    "test_top3_accuracy",
    "test_mae",
    "test_rmse",
    "test_r2",
    "test_mape",
    "mean_reconstruction_error",
)

MODEL_RUNS = build_schema(
    run_id=LONG,
    study_id=LONG,
    model_name=TEXT,
    finished_at=TIMESTAMP,
    params_json=TEXT,
    num_parameters=LONG,
    num_epochs_trained=INT,
    **dict.fromkeys(RUN_METRICS, DOUBLE),
    epoch_losses=ArrayType(build_schema(loss=DOUBLE, val_loss=DOUBLE)),
)

NETWORK_WEIGHTS = build_schema(
    weight_id=LONG,
    network_name=TEXT,
    layer_no=INT,
    from_unit=INT,
    to_unit=INT,
    weight=DOUBLE,
)

MODEL_DATASET = build_schema(
    carpeta_id=LONG,
    split_name=TEXT,
    true_class=INT,
    features=ArrayType(DOUBLE),
    latitud=DOUBLE,
    longitud=DOUBLE,
)

TABLES = {
    "case_files": CASE_FILES,
    "case_intake": CASE_FILES,
    "case_csv": build_schema(
        record_id=LONG, file_name=TEXT, line_no=INT, csv_text=TEXT
    ),
    "case_revisions": build_schema(
        build_schema(revision_id=LONG, revised_at=TIMESTAMP, withdrawn=BOOLEAN),
        CASE_FILES,
    ),
    "boroughs": build_schema(alcaldia=TEXT, zona=TEXT),
    "holiday_rules": build_schema(
        rule_id=LONG,
        holiday_name=TEXT,
        month_no=INT,
        day_no=INT,
        weekday_no=INT,
        week_no=INT,
        first_year=INT,
        last_year=INT,
        every_years=INT,
    ),
    "taxi_trips": build_schema(
        trip_id=LONG,
        tpep_pickup_datetime=TIMESTAMP,
        tpep_dropoff_datetime=TIMESTAMP,
        passenger_count=INT,
        trip_distance=DOUBLE,
        fare_amount=DOUBLE,
        tip_amount=DOUBLE,
        high_tip=INT,
        trip_duration=INT,
    ),
    "issued_forecasts": build_schema(
        forecast_id=LONG,
        model_name=TEXT,
        colonia=TEXT,
        fecha=DATE,
        prediction=DOUBLE,
        issued_at=TIMESTAMP,
    ),
    "class_scores": build_schema(
        score_id=LONG, model_name=TEXT, true_class=INT, probabilities=ArrayType(DOUBLE)
    ),
    "model_runs": MODEL_RUNS,
    "network_weights": NETWORK_WEIGHTS,
}

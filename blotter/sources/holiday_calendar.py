"""Default holiday rules for datasets that do not include their own."""

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.schemas import TABLES
from blotter.sources.tables import create_dataframe

_MONDAY = 2

# Mexico's statutory holidays, from article 74 of its federal labour law, in calendar order.
# Fields: name, month, day, weekday, week of the month, first year, last year, years between occurrences.
_FEDERAL_HOLIDAYS = (
    ("Año Nuevo", 1, 1, None, None, 1901, None, 1),
    ("Día de la Constitución", 2, 5, None, None, 1917, 2005, 1),
    ("Día de la Constitución", 2, None, _MONDAY, 1, 2006, None, 1),
    ("Natalicio de Benito Juárez", 3, 21, None, None, 1917, 2006, 1),
    ("Natalicio de Benito Juárez", 3, None, _MONDAY, 3, 2007, None, 1),
    ("Día del Trabajo", 5, 1, None, None, 1923, None, 1),
    ("Día de la Independencia", 9, 16, None, None, 1901, None, 1),
    ("Transmisión del Poder Ejecutivo Federal", 10, 1, None, None, 2024, None, 6),
    ("Día de la Revolución", 11, 20, None, None, 1917, 2005, 1),
    ("Día de la Revolución", 11, None, _MONDAY, 3, 2006, None, 1),
    ("Transmisión del Poder Ejecutivo Federal", 12, 1, None, None, 1970, 2018, 6),
    ("Navidad", 12, 25, None, None, 1901, None, 1),
)


def federal_holiday_rules(spark: SparkSession) -> DataFrame:
    """Return Mexico's federal holidays as a DataFrame with the `holiday_rules` schema."""
    rows = [(rule_id, *rule) for rule_id, rule in enumerate(_FEDERAL_HOLIDAYS, 1)]
    return create_dataframe(spark, rows, TABLES["holiday_rules"])

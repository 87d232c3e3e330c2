"""Next-month hotspot forecasting from historical counts in each grid cell and its neighbours."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    sequence,
    trunc,
)

from blotter.models import mllib
from blotter.operators.joins import attach
from blotter.operators.ranking import count_by
from blotter.operators.selection import filter_since_year
from blotter.operators.spatial import CELL, Grid, with_surroundings
from blotter.operators.splits import HOLDOUT_START
from blotter.plans.cases import FIRST_YEAR, filter_usable_cases
from blotter.sources.schemas import LATITUDE, LONGITUDE, EVENT_DATE
from blotter.sources.tables import write_table
from blotter.workspace import materialize

MONTH = "month_start"

# Rolling mean window sizes, in months, for counts per cell and per 3x3 block. 0 means all preceding months.
LOOKBACK_WINDOWS = {"cell_n": (1, 3, 12, 0), "block_n": (3, 0)}


def forecast_hotspots(
    cases: DataFrame, out_dir: str, cutoff: dt.date = HOLDOUT_START
) -> DataFrame:
    """Predict and rank monthly case counts per grid cell, from `cutoff` through the month after the latest event.

    A pooled linear model is trained on months before the cutoff. The future month has a null `total` and is also
    written to `next_month` with cell bounds. Cases are aggregated first, so downstream cost scales with grid size.
    """
    usable_df = filter_usable_cases(cases)
    grid = Grid.fit(usable_df, LATITUDE, LONGITUDE)
    gridded_df = grid.locate(
        filter_since_year(usable_df, EVENT_DATE, FIRST_YEAR)
    ).withColumn(MONTH, trunc(EVENT_DATE, "month"))
    counts = materialize(with_surroundings(count_by(gridded_df, MONTH, *CELL), [MONTH]))

    cells = attach(
        grid.cells(cases.sparkSession),
        counts.agg(add_months(F.max(MONTH), 1).alias("coming")),
    )
    months = sequence(
        lit(dt.date(FIRST_YEAR, 1, 1)), "coming", expr("INTERVAL 1 MONTH")
    )
    panel_df = (
        cells.withColumn(MONTH, explode(months))
        .join(counts, [MONTH, *CELL], "left")
        .fillna(0, list(LOOKBACK_WINDOWS))
    )
    cell_window = Window.partitionBy(*CELL).orderBy(MONTH)
    features = {
        f"{count_col}_{size}": avg(count_col).over(
            cell_window.rowsBetween(-size or Window.unboundedPreceding, -1)
        )
        for count_col, window_sizes in LOOKBACK_WINDOWS.items()
        for size in window_sizes
    }
    features_df = materialize(
        panel_df.withColumns(features).dropna(subset=list(features))
    )

    model = mllib.fit_regressor(
        features_df.filter(col(MONTH) < cutoff), list(features), "cell_n", "linear"
    )
    predictions = mllib.predict(
        model, features_df.filter(col(MONTH) >= cutoff)
    ).withColumns(
        {
            "prediction": greatest("prediction", lit(0.0)),
            "total": expr(f"if({MONTH} < coming, cell_n, NULL)"),
        }
    )
    rank = row_number().over(
        Window.partitionBy(MONTH).orderBy(desc("prediction"), *CELL)
    )
    ranked_df = predictions.withColumn("rank_no", rank).drop(
        *features, *LOOKBACK_WINDOWS, "coming"
    )
    write_table(
        ranked_df.filter("total IS NULL").drop("total"), f"{out_dir}/next_month"
    )
    return ranked_df.select(MONTH, *CELL, "total", "prediction", "rank_no")

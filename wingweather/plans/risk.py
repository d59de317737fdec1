"""Two risk models, each trained on data before a cutoff date and used to score later data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.functions.parsing import NULL_TOKENS
from wingweather.functions.times import timestamp_ntz_lit
from wingweather.operators.scorecard import Scorecard
from wingweather.plans.links import build_dataset_links
from wingweather.plans.strike_weather import (
    exposure_hours,
    enrich_incidents_with_weather,
)
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize
from wingweather.sources.warehouse import Warehouse

TRAIN_TEST_CUTOFF = datetime(2022, 1, 1)


class RiskModel(NamedTuple):
    """A model's label column and its numeric and categorical features as named SQL expressions."""

    name: str
    time: str
    label: str
    numbers: Mapping[str, str]
    categories: Mapping[str, str]


def _scale_feature_sql(expr: str, center: float, scale: float) -> str:
    """Return SQL that centers and scales a feature, mapping null and non-finite values to 0.

    The asinh transform dampens outliers while preserving their order.
    """
    return f"if(abs({expr}) < double('Infinity'), asinh(({expr} - {center}) / {scale}), 0D)"


def _normalize_category_sql(column: str) -> str:
    """Return SQL that replaces missing-value tokens in the column with null."""
    return f"if({column} IN {NULL_TOKENS}, NULL, {column})"


DAMAGE_RISK_MODEL = RiskModel(
    name="damage_risk",
    time="raw_incidented_at",
    label="indicated_damage",
    numbers={
        "mass": _scale_feature_sql("ac_mass", 3, 2),
        "log_height": _scale_feature_sql("log1p(height / 100)", 1, 2),
        "airspeed": _scale_feature_sql("speed", 140, 80),
        # Missing aircraft data usually means the report is for remains found on the runway.
        "mass_unknown": "ac_mass IS NULL",
        "height_unknown": "height IS NULL",
        "wind": _scale_feature_sql("wind_ms", 4, 5),
        "visibility": _scale_feature_sql("visibility_m", 12000, 10000),
        "temperature": _scale_feature_sql("temp_c", 15, 25),
    },
    categories={
        "size": _normalize_category_sql("animal_size"),
        "flock": _normalize_category_sql("num_struck"),
        "engine": _normalize_category_sql("type_eng"),
        "phase": _normalize_category_sql("phase_of_flight"),
    },
)

STRIKE_HOUR_MODEL = RiskModel(
    name="strike_hour",
    time="hour_at",
    label="had_strike",
    numbers={
        "wind": _scale_feature_sql("wind_ms", 4, 3),
        "visibility": _scale_feature_sql("visibility_m", 12000, 6000),
        "log_ceiling": _scale_feature_sql("log1p(ceiling_m)", 8, 2),
        "temperature": _scale_feature_sql("temp_c", 15, 15),
        # Use several Fourier terms: bird activity peaks at dawn and dusk and in spring and autumn.
        **{
            f"{cycle}_{trig_fn}{order}": f"{trig_fn}({order} * 2 * pi() * {phase})"
            for cycle, phase, orders in (
                ("day", "hour(hour_at) / 24", (1, 2, 3, 4)),
                ("year", "dayofyear(hour_at) / 365.25D", (1, 2)),
            )
            for order in orders
            for trig_fn in ("cos", "sin")
        },
    },
    categories={},
)


def train(model: RiskModel, df: DataFrame, warehouse: Warehouse) -> None:
    """Fit the model on `df` and save its weights to the warehouse, overwriting any previous fit."""
    features = _with_model_inputs(model, df)
    scorecard = Scorecard.fit(
        features, model.label, list(model.numbers), list(model.categories)
    )
    weights = scorecard.to_rows(warehouse.spark).withColumn("model", F.lit(model.name))
    warehouse.model_weights.append(weights, batch=model.name)


def score(model: RiskModel, df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the `probability` predicted by the saved model. No label column is required."""
    scorecard = Scorecard.from_rows(
        warehouse.model_weights.read().filter(F.col("model") == model.name)
    )
    if not scorecard.weights:
        raise LookupError(
            f"The model {model.name} has not been trained in this warehouse."
        )
    return _with_model_inputs(model, df).withColumn(
        "probability", scorecard.probability()
    )


def train_and_score(
    model: RiskModel,
    df: DataFrame,
    warehouse: Warehouse,
    cutoff: datetime = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Train on the rows before `cutoff` and score the rows at or after it."""
    df = materialize(df)
    is_train = F.col(model.time) < timestamp_ntz_lit(cutoff)
    train(model, df.filter(is_train), warehouse)
    return score(model, df.filter(~is_train), warehouse)


def _with_model_inputs(model: RiskModel, df: DataFrame) -> DataFrame:
    feature_exprs = {**model.numbers, **model.categories}
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    )


def damage_risk_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict damage probability per strike from 2022 on, using flight, animal and weather data."""
    data = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    report_columns = "indicated_damage animal_size num_struck ac_mass type_eng phase_of_flight height speed"
    labelled = data.reports.filter("indicated_damage IN (0, 1)")
    incidents = enrich_incidents_with_weather(
        labelled, build_dataset_links(data), data.observations, *report_columns.split()
    )
    return train_and_score(DAMAGE_RISK_MODEL, incidents, warehouse).selectExpr(
        "index_nr",
        "raw_incidented_at",
        "indicated_damage",
        "probability AS damage_probability",
    )


def strike_hour_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict strike probability per station-hour from 2022 on, using weather, season and hour."""
    data = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    hours = exposure_hours(data.reports, build_dataset_links(data), data.observations)
    labelled = hours.withColumn("had_strike", F.col("strike_count") > 0)
    return train_and_score(STRIKE_HOUR_MODEL, labelled, warehouse).selectExpr(
        "station", "hour_at", "had_strike", "probability AS strike_probability"
    )

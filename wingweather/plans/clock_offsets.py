"""Infer from weather data whether an airport's report times are in UTC or local time.

Reports have no time zone, so those in local time get joined to weather that is hours off. However,
many reports describe sky conditions and precipitation. At the correct offset, these agree with the
station's observations far more often than by chance. The mapping from observed to reported
conditions is learned from the input, and evidence is pooled across airports in the same region.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wingweather.functions.times import HOUR, floor_to_hour, time_bucket
from wingweather.operators.joins import join_aggregated
from wingweather.plans.incidents import get_valid_incidents
from wingweather.plans.links import build_dataset_links
from wingweather.plans.observations import filter_to_linked_stations, station_hours
from wingweather.plans.strike_weather import CEILING_CLASS_SQL
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize

_CONDITIONS = {"sky": ("low", "high", "unlimited"), "air": ("murky", "clear")}

_REPORTED_SKY_SQL = """CASE sky
    WHEN 'Overcast' THEN 'low' WHEN 'Some Cloud' THEN 'high' WHEN 'No Cloud' THEN 'unlimited'
END"""
# The core observation columns lack precipitation, so visibility is a proxy for rain, snow and fog.
_REPORTED_AIR_SQL = """CASE
    WHEN precipitation RLIKE 'Rain|Snow|Fog' THEN 'murky' WHEN said_sky IS NOT NULL THEN 'clear'
END"""
_OBSERVED_AIR_SQL = (
    "CASE visibility_m < 10000 WHEN true THEN 'murky' WHEN false THEN 'clear' END"
)

# Roughly how long a sky condition or a shower persists.
_CLUSTER_INTERVAL = 6 * HOUR
# Typical and maximum difference between a time zone and solar time, in hours.
_USUAL_DRIFT, _MAX_DRIFT = 1.5, 3

_REGION_DEGREES = 10
# Regional reporting conventions, each with the fraction of airports that use local time.
_LOCAL_SHARE_BY_CONVENTION = {"mostly_utc": 0.01, "mixed": 0.5, "mostly_local": 0.99}

_CLOCK_KEY = ["airport_id", "offset_hours", "summer_time"]
_AIRPORT_WINDOW_SQL = "OVER (PARTITION BY airport_id)"


def compute_offset_evidence(
    reports: DataFrame, links: DataFrame, observations: DataFrame, iterations: int = 3
) -> DataFrame:
    """Compute the log-likelihood ratio, as `evidence`, for each airport and candidate offset.

    A candidate is `offset_hours` ahead of UTC, plus one hour of daylight saving if `summer_time`
    is set. Each EM-style iteration counts pairs of reported and observed conditions, weighted by
    the candidate's current posterior probability, then rescores the candidates from those counts.
    Agreement on a rare condition scores higher; hours without an observation contribute nothing.
    """
    crosstab = materialize(_crosstab_remarks(reports, links, observations))

    def aggregate_evidence(log_ratio: Column) -> DataFrame:
        return crosstab.groupBy(*_CLOCK_KEY, "region", "drift").agg(
            F.expr("sum(count) AS report_count"),
            F.expr(
                "sum(if(coalesce(seen_sky, seen_air) IS NULL, 0, count)) AS compared_count"
            ),
            F.round(F.sum(F.col("share") * log_ratio), 6).alias("evidence"),
        )

    evidence = aggregate_evidence(F.lit(0.0))
    for _ in range(iterations):
        weighted_counts = (
            crosstab.join(
                _with_posterior_probability(evidence).select(
                    *_CLOCK_KEY, "probability"
                ),
                _CLOCK_KEY,
            )
            .groupBy("said_sky", "seen_sky", "said_air", "seen_air")
            .agg(F.expr("round(sum(share * probability), 3) AS weight"))
            .collect()
        )
        evidence = aggregate_evidence(
            sum(
                _log_likelihood_ratio(feature, weighted_counts)
                for feature in _CONDITIONS
            )
        )
    return evidence


def classify_time_base(evidence: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Return each airport's most likely offset, its probability of using UTC, and `time_base`.

    `time_base` is `utc` or `local`, or `undecided` if neither reaches `confidence`. It combines the
    airport's own evidence with its region's estimated convention: mostly UTC, mostly local or mixed.
    """
    sort_fields = (
        "-probability AS rank, summer_time, abs(offset_hours) AS size, offset_hours"
    )
    best_fit_aggs = (
        F.expr(
            f"min(struct({sort_fields}, compared_count)) FILTER (WHERE offset_hours {predicate}) AS {name}"
        )
        for name, predicate in (("as_utc", "= 0"), ("as_local", "!= 0"))
    )
    airports = materialize(
        _with_posterior_probability(evidence)
        .groupBy("airport_id", "region", "report_count")
        .agg(
            F.expr("sum(if(offset_hours = 0, probability, 0D)) AS utc"), *best_fit_aggs
        )
    )
    utc_probability_sql = " + ".join(
        f"{convention} * {1 - share}D * utc / {_likelihood_sql(share)}"
        for convention, share in _LOCAL_SHARE_BY_CONVENTION.items()
    )
    time_base_sql = f"""CASE
        WHEN utc_probability >= {confidence} THEN 'utc'
        WHEN 1 - utc_probability >= {confidence} THEN 'local'
        ELSE 'undecided'
    END AS time_base"""
    return (
        join_aggregated(airports, _estimate_region_conventions(airports), "region")
        .selectExpr("*", f"round({utc_probability_sql}, 4) AS utc_probability")
        .selectExpr("*", "if(utc_probability >= 0.5, as_utc, as_local) AS best")
        .selectExpr(
            "airport_id",
            "report_count",
            "best.compared_count",
            "best.offset_hours",
            "best.summer_time",
            "utc_probability",
            time_base_sql,
        )
    )


def _estimate_region_conventions(airports: DataFrame, iterations: int = 8) -> DataFrame:
    """Estimate the probability of each convention per region, learning the priors iteratively."""
    log_likelihoods = (
        F.expr(f"sum(ln({_likelihood_sql(share)})) {convention}")
        for convention, share in _LOCAL_SHARE_BY_CONVENTION.items()
    )
    regions = materialize(airports.groupBy("region").agg(*log_likelihoods))

    def compute_posteriors(prior_counts: Mapping[str, float]) -> DataFrame:
        weights = {
            c: f"{prior_counts[c]}D * exp({c} - greatest({', '.join(_LOCAL_SHARE_BY_CONVENTION)}))"
            for c in _LOCAL_SHARE_BY_CONVENTION
        }
        total = " + ".join(weights.values())
        return regions.selectExpr(
            "region",
            *(f"{weights[c]} / ({total}) AS {c}" for c in _LOCAL_SHARE_BY_CONVENTION),
        )

    prior_counts = dict.fromkeys(_LOCAL_SHARE_BY_CONVENTION, 1.0)
    for _ in range(iterations):
        count_exprs = (
            f"round(coalesce(sum({convention}), 0D), 4) + 0.3D AS {convention}"
            for convention in _LOCAL_SHARE_BY_CONVENTION
        )
        prior_counts = (
            compute_posteriors(prior_counts).selectExpr(*count_exprs).first().asDict()
        )
    return compute_posteriors(prior_counts)


def _likelihood_sql(local_share: float) -> str:
    """Return SQL for the likelihood of an airport's evidence given its region's local-time share."""
    return f"({1 - local_share}D * utc + {local_share}D * (1 - utc))"


def _crosstab_remarks(
    reports: DataFrame, links: DataFrame, observations: DataFrame
) -> DataFrame:
    """Cross-tabulate reported and observed conditions per candidate offset, as `count` and `share`.

    Strikes occur in clusters that share the same weather, so `share` is normalized to sum to 1 per
    airport and time bucket. `drift` is the difference between the offset and the airport's solar
    time, in hours.
    """
    links = materialize(
        links.select("airport_id", "meteostation_id", "air_lat", "air_lon")
    )
    grid_cell_sql = ", ".join(
        f"rint({axis} / {_REGION_DEGREES})" for axis in ("air_lat", "air_lon")
    )
    candidate_offsets = (
        links.selectExpr("*", f"xxhash64({grid_cell_sql}) AS region")
        .selectExpr("*", "explode(sequence(-12, 14)) AS offset_hours")
        .selectExpr(
            "*", "abs(pmod(offset_hours - air_lon / 15 + 12, 24) - 12) AS drift"
        )
        .selectExpr("*", "explode(array(false, true)) AS summer_time")
        .filter(f"if(offset_hours = 0, NOT summer_time, drift <= {_MAX_DRIFT})")
    )
    observed = station_hours(filter_to_linked_stations(observations, links)).selectExpr(
        "station AS meteostation_id",
        "hour_at",
        f"nullif({CEILING_CLASS_SQL}, 'not_measured') AS seen_sky",
        f"{_OBSERVED_AIR_SQL} AS seen_air",
    )
    reported = (
        get_valid_incidents(reports, "sky", "precipitation")
        .withColumns(
            {
                "said_sky": F.expr(_REPORTED_SKY_SQL),
                "clock": floor_to_hour("raw_incidented_at"),
            }
        )
        .withColumn("said_air", F.expr(_REPORTED_AIR_SQL))
        .filter("said_air IS NOT NULL")
        .groupBy("airport_id", "clock", "said_sky", "said_air")
        .count()
        .withColumn("spell", time_bucket("clock", _CLUSTER_INTERVAL))
        .selectExpr(
            "*", "count / sum(count) OVER (PARTITION BY airport_id, spell) AS share"
        )
    )
    is_dst_sql = "summer_time AND (month(clock) BETWEEN 4 AND 10) = (air_lat >= 0)"
    hour_at = F.expr(f"clock - make_dt_interval(0, offset_hours + int({is_dst_sql}))")
    return (
        reported.join(candidate_offsets, "airport_id")
        .withColumn("hour_at", hour_at)
        .join(observed, ["meteostation_id", "hour_at"], "left")
        .groupBy(
            *_CLOCK_KEY,
            "region",
            "drift",
            "said_sky",
            "seen_sky",
            "said_air",
            "seen_air",
        )
        .agg(F.sum("count").alias("count"), F.sum("share").alias("share"))
    )


def _with_posterior_probability(evidence: DataFrame) -> DataFrame:
    """Add each candidate offset's posterior `probability`, using only its own airport's evidence.

    The prior gives UTC the same weight as all local offsets combined, and favors local offsets
    close to solar time.
    """
    prior_weight = (
        f"if(offset_hours = 0, NULL, exp(-pow(drift / {_USUAL_DRIFT}D, 2) / 2))"
    )
    return (
        evidence.selectExpr(
            "*",
            f"ifnull({prior_weight} / sum({prior_weight}) {_AIRPORT_WINDOW_SQL}, 1D) prior",
        )
        .selectExpr(
            "*", f"prior * exp(evidence - max(evidence) {_AIRPORT_WINDOW_SQL}) AS odds"
        )
        .selectExpr("*", f"odds / sum(odds) {_AIRPORT_WINDOW_SQL} AS probability")
    )


def _log_likelihood_ratio(feature: str, weighted_counts: list[Row]) -> Column:
    """Return a column with log(P(reported | observed) / P(reported)) for a weather feature."""
    joint_counts = Counter(product(_CONDITIONS[feature], repeat=2))
    for row in weighted_counts:
        pair = row[f"seen_{feature}"], row[f"said_{feature}"]
        if pair in joint_counts:
            joint_counts[pair] += row.weight
    observed_counts = Counter()
    reported_counts = Counter()
    for (observed, reported), weight in joint_counts.items():
        observed_counts[observed] += weight
        reported_counts[reported] += weight
    cases = " ".join(
        f"WHEN seen_{feature} = '{observed}' AND said_{feature} = '{reported}' "
        f"THEN {math.log(weight * joint_counts.total() / observed_counts[observed] / reported_counts[reported]):.6f}D"
        for (observed, reported), weight in joint_counts.items()
    )
    return F.expr(f"CASE {cases} ELSE 0D END")


def estimate_report_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each linked airport whose reports describe the weather as using UTC or local time.

    `offset_hours` is the reported time minus UTC, excluding daylight saving. `compared_count` is
    the number of reports that have a station observation at that offset.
    """
    data = Dataset(spark, data_dir)
    return classify_time_base(
        compute_offset_evidence(
            data.reports, build_dataset_links(data), data.observations
        )
    )

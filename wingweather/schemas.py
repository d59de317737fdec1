"""Declared schemas of every table that the jobs read or write. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()


def _build_schema(*parts: StructType | tuple[DataType, str]) -> StructType:
    """Concatenate existing schemas and `(type, "space-separated names")` groups into one schema."""
    fields: list[StructField] = []
    for part in parts:
        if isinstance(part, StructType):
            fields += part.fields
        else:
            data_type, names = part
            fields += [StructField(name, data_type) for name in names.split()]
    return StructType(fields)


# Inputs

# The 100 columns of the strike report export, in file order.
REPORTS = _build_schema(
    (LONG, "index_nr"),
    (TIME, "incident_date"),
    (LONG, "incident_month incident_year"),
    (TEXT, "time_text time_of_day airport_id airport"),
    (DOUBLE, "latitude longitude"),
    (
        TEXT,
        "runway state_code faaregion location_text opid operator_name reg flt aircraft ama amo",
    ),
    (DOUBLE, "ema emo"),
    (TEXT, "ac_class"),
    (DOUBLE, "ac_mass"),
    (TEXT, "type_eng"),
    (DOUBLE, "num_engs eng_1_pos eng_2_pos eng_3_pos eng_4_pos"),
    (TEXT, "phase_of_flight"),
    (DOUBLE, "height speed distance"),
    (TEXT, "sky precipitation"),
    (DOUBLE, "aos cost_repairs cost_other cost_repairs_infl_adj cost_other_infl_adj"),
    (LONG, "ingested_other indicated_damage"),
    (TEXT, "damage_level"),
    (LONG, "str_rad dam_rad str_windshld dam_windshld str_nose dam_nose"),
    (LONG, "str_eng1 dam_eng1 ing_eng1 str_eng2 dam_eng2 ing_eng2"),
    (LONG, "str_eng3 dam_eng3 ing_eng3 str_eng4 dam_eng4 ing_eng4"),
    (
        LONG,
        "str_prop dam_prop str_wing_rot dam_wing_rot str_fuse dam_fuse str_lg dam_lg",
    ),
    (LONG, "str_tail dam_tail str_lghts dam_lghts str_other dam_other"),
    (TEXT, "other_specify effect effect_other"),
    (DOUBLE, "bird_band_number"),
    (TEXT, "species_id species remarks"),
    (LONG, "remains_collected remains_sent"),
    (TEXT, "warned num_seen num_struck animal_size enroute_state"),
    (DOUBLE, "nr_injuries nr_fatalities"),
    (TEXT, "comments reported_name reported_title report_source person lupdate"),
    (LONG, "transfer"),
)

# The columns of the station catalogue, in file order.
CATALOG = _build_schema(
    (TEXT, "usaf wban station_name ctry state_code icao"),
    (DOUBLE, "lat lon elev_m"),
    (TEXT, "begin_date end_date"),
)

# The 16 core columns of a weather record.
OBSERVATIONS = _build_schema(
    (TEXT, "station"),
    (TIME, "observed_at"),
    (TEXT, "source_code"),
    (DOUBLE, "latitude longitude elevation"),
    (
        TEXT,
        "station_name report_type call_sign quality_control wnd cig vis tmp dew slp",
    ),
)

# The partition column of stored observations, used for partition pruning in temporal joins.
OBSERVED_YEAR = "observed_year"

EXPORT_FILES = _build_schema(
    (LONG, "export_id"), (TIME, "delivered_at"), (TEXT, "body")
)
ARCHIVE_FILES = _build_schema((TEXT, "file_name body"))
CATALOG_FILES = _build_schema((LONG, "file_id"), (TEXT, "body"))
MANIFEST_LINES = _build_schema((TEXT, "url"))
LOAD_LOG = _build_schema((LONG, "id"), (TIME, "loaded_at"), (TEXT, "src json_payload"))
STATE_ZONES = _build_schema((TEXT, "state_code zone_id"))
SERVICE_REPLIES = _build_schema(
    (LONG, "reply_id"),
    (TEXT, "station"),
    (TIME, "started_at ended_at"),
    (INT, "http_status"),
    (TEXT, "body"),
)

# Stations, links and enrichment

STATIONS = _build_schema(
    (TEXT, "meteostation_id usaf wban station_name ctry state_code icao"),
    (DOUBLE, "lat lon elev_m"),
    (TIME, "begin_at end_at"),
)
LINKS = _build_schema(
    (TEXT, "airport_id"),
    (DOUBLE, "air_lat air_lon"),
    (TEXT, "meteostation_id"),
    (DOUBLE, "station_lat station_lon distance"),
    (LONG, "rn"),
)
STORED_LINKS = _build_schema(LINKS, (INT, "run_no"))
INCIDENTS = _build_schema(
    (LONG, "index_nr"), (TEXT, "airport_id"), (TIME, "raw_incidented_at incidented_at")
)
REQUESTS = _build_schema(
    (LONG, "index_nr"),
    (TEXT, "meteostation_id"),
    (TIME, "raw_incidented_at started_at ended_at"),
)
ENRICHED = _build_schema(
    REQUESTS, (TIME, "observed_at"), (TEXT, "report_type tmp json_data")
)
# `status` and `attempts` are populated only for rows fetched from the weather service.
STORED_ENRICHED = _build_schema(ENRICHED, (TEXT, "status"), (INT, "attempts run_no"))
CURRENT_WEATHER = _build_schema(ENRICHED, (TEXT, "update_id change_kind"))
FAILED_REQUESTS = _build_schema(
    REQUESTS, (TEXT, "status"), (INT, "attempts run_no"), (TEXT, "error")
)
FAILED_LOOKUPS = _build_schema(
    (TEXT, "station"), (TIME, "started_at ended_at"), (INT, "attempts")
)

# Validation and loading

QUARANTINED_REPORTS = _build_schema(REPORTS, (TEXT, "reject_reason"))
QUALITY_COUNTS = _build_schema((TEXT, "report_source verdict"), (LONG, "report_count"))
DELIVERED_REPORTS = _build_schema(
    REPORTS, (TIME, "delivered_at"), (LONG, "export_id"), (INT, "record_no")
)
CURRENT_REPORTS = _build_schema(DELIVERED_REPORTS, (BOOLEAN, "in_full_export"))
REJECTED_RECORDS = _build_schema(
    (LONG, "export_id"), (INT, "record_no"), (TEXT, "reject_reason record_text")
)
LOADED_OBSERVATIONS = _build_schema((TEXT, "file_name"), OBSERVATIONS)
LOAD_AUDIT = _build_schema(
    (TEXT, "src status"),
    (LONG, "row_count"),
    (TIME, "first_at last_at loaded_at"),
    (TEXT, "json_payload"),
)
REJECTED_FILES = _build_schema((TEXT, "file_name reject_reason"))
COMPACTED_OBSERVATIONS = _build_schema(
    OBSERVATIONS, (LONG, "copy_count"), (TEXT, "merge_id merge_action")
)

# Analytics tables

MEASURES = _build_schema(
    (INT, "wind_dir"),
    (DOUBLE, "wind_ms"),
    (INT, "ceiling_m visibility_m"),
    (DOUBLE, "temp_c dew_c pressure_hpa"),
)
STRIKE_WEATHER = _build_schema(
    (LONG, "index_nr"),
    (TEXT, "airport_id"),
    (TIME, "raw_incidented_at"),
    (TEXT, "aircraft phase_of_flight species_id"),
    (LONG, "indicated_damage"),
    (DOUBLE, "cost_repairs"),
    (TEXT, "meteostation_id"),
    (TIME, "observed_at"),
    MEASURES,
)
READINGS = _build_schema(
    (TEXT, "station"), (TIME, "observed_at"), (TEXT, "report_type tmp")
)
WINDOW_MATCHES = _build_schema(
    (LONG, "index_nr"),
    (TEXT, "meteostation_id"),
    (TIME, "raw_incidented_at observed_at"),
    (TEXT, "report_type tmp"),
)
CURRENT_CONDITIONS = _build_schema(
    (TEXT, "station"),
    (TIME, "observed_at"),
    (TEXT, "report_type wnd vis tmp"),
    (LONG, "row_count"),
)
HOURLY_RECORDS = _build_schema(
    (TEXT, "station report_type"), (TIME, "observed_at hour_at"), MEASURES
)
HOURLY_WEATHER = _build_schema(
    (TEXT, "station"),
    (TIME, "hour_at"),
    (LONG, "record_count"),
    (DOUBLE, "min_temp_c max_temp_c max_wind_ms"),
    (INT, "min_visibility_m"),
)
MODEL_WEIGHTS = _build_schema((TEXT, "model input level"), (DOUBLE, "weight"))
BURSTS = _build_schema(
    (TEXT, "airport_id"), (TIME, "first_at last_at"), (LONG, "incident_count")
)
STRIKE_SLOTS = _build_schema(
    (TEXT, "airport_id"),
    (LONG, "slot"),
    (TIME, "first_at last_at"),
    (LONG, "event_count"),
)

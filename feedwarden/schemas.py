"""Input table schemas and shared column name and value constants."""

# Source tags of the two feeds being compared: SCADA and the meter.
SCADA = "PSS_SCADA_CLT"
METER = "PSS_METER_RES"

# The only energy type with special handling in the checks.
SOLAR = "SOLAR"

STATION = "substation_id"
STATION_DETAIL_COLUMNS = ("substation_name", "energy_type", "capacity")

# A series (or feed) is one source at one station. Its readings are ordered by measurement
# timestamp; the row id only breaks ties between readings with the same timestamp.
SERIES_KEY = (STATION, "source_tag")
SERIES_ORDER = ("ts", "auto_index")

READINGS_SCHEMA = """
    auto_index BIGINT, substation_id STRING, ts TIMESTAMP_NTZ, source_tag STRING,
    attribute_1 DOUBLE, attribute_2 DOUBLE, attribute_3 DOUBLE, attribute_4 DOUBLE,
    attribute_5 DOUBLE, received_at TIMESTAMP_NTZ
"""
STATIONS_SCHEMA = (
    "substation_id STRING, substation_name STRING, energy_type STRING, capacity DOUBLE"
)
CONTACTS_SCHEMA = "substation_id STRING, gap_level BIGINT, email STRING"
CONTACT_EDITS_SCHEMA = """
    edit_id BIGINT, edited_at TIMESTAMP_NTZ, edit_kind STRING,
    substation_id STRING, gap_level BIGINT, email STRING
"""
STATUS_LOG_SCHEMA = """
    substation_id STRING, gap_level BIGINT, last_data_ts TIMESTAMP_NTZ, notified_at TIMESTAMP_NTZ
"""
FEED_INSPECTIONS_SCHEMA = """
    inspection_id BIGINT, substation_id STRING, source_tag STRING, reading_date DATE,
    verdict STRING
"""
ESCALATION_LEVELS_SCHEMA = "gap_level BIGINT, min_gap_minutes BIGINT"
DIFF_RULES_SCHEMA = "threshold_pct DOUBLE, last_n_hours INT, diff_func STRING"
REPEAT_RULES_SCHEMA = "last_hours INT, min_repeating_ts INT"

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "contacts": CONTACTS_SCHEMA,
    "contact_edits": CONTACT_EDITS_SCHEMA,
    "status_log": STATUS_LOG_SCHEMA,
    "feed_inspections": FEED_INSPECTIONS_SCHEMA,
    "escalation_levels": ESCALATION_LEVELS_SCHEMA,
    "diff_rules": DIFF_RULES_SCHEMA,
    "repeat_rules": REPEAT_RULES_SCHEMA,
}

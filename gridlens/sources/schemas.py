"""Declared schemas of the raw sources.

Identifiers, dates and times are text as the sources deliver them; cleaning
turns them into typed columns. Declaring the schema keeps leading zeros of
account numbers and avoids an inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()
TS = TimestampNTZType()

PORTAL_SIGNUPS = _schema(
    ("device_serial", S),
    ("partner_name", S),
    ("customer_email", S),
    ("utility_account_id", S),
    ("utility_zone", S),
    ("iso_market", S),
    ("thermostat_model", S),
    ("enrollment_date", S),
    ("enrollment_status", S),
    ("opt_out_date", S),
    ("signup_incentive_paid", S),
    ("annual_incentive_paid", B),
)

CRM_CUSTOMERS = _schema(
    ("customer_id", S),
    ("full_name", S),
    ("email", S),
    ("address", S),
    ("city", S),
    ("state", S),
    ("zip", S),
    ("utility_account_number", S),
    ("utility_name", S),
    ("created_at", S),
)

CRM_ENROLLMENTS = _schema(
    ("enrollment_id", L),
    ("customer_id", S),
    ("program_id", L),
    ("partner_id", L),
    ("enrolled_date", S),
    ("status", S),
    ("capacity_kw", S),
    ("notes", S),
)

PARTNERS = _schema(
    ("partner_id", L),
    ("partner_name", S),
    ("api_endpoint", S),
    ("contract_start_date", S),
    ("revenue_share_pct", D),
    ("contact_email", S),
)

PROGRAMS = _schema(
    ("program_id", L),
    ("program_name", S),
    ("iso_market", S),
    ("utility_name", S),
    ("program_type", S),
    ("capacity_rate_per_kw", D),
    ("season", S),
)

DR_EVENTS = _schema(
    ("event_id", L),
    ("program_id", L),
    ("event_date", S),
    ("event_start_time", S),
    ("event_end_time", S),
    ("iso_market", S),
    ("mw_called", D),
    ("mw_delivered", D),
    ("event_type", S),
    ("temperature_f", D),
)

INTERVAL_READS = _schema(
    ("utility_account_id", S),
    ("meter_id", S),
    ("interval_start_local", S),
    ("interval_start_utc", S),
    ("usage_kwh", D),
    ("data_quality_flag", S),
    ("event_id", L),
    ("is_event_window", I),
    ("source_file", S),
    ("received_at", TS),
)

METER_HISTORY = _schema(
    ("utility_account_id", S),
    ("meter_id", S),
    ("interval_start_local", S),
    ("interval_start_utc", S),
    ("usage_kwh", D),
    ("data_quality_flag", S),
    ("source_file", S),
    ("received_at", TS),
)

LOCATION = _schema(("zip", S), ("state", S), ("lat", D), ("lon", D))

RUNTIME_ENTRY = _schema(
    ("date", S),
    ("runtime_minutes", I),
    ("setpoint_delta_f", D),
    ("mode", S),
    ("responded_to_event", B),
)

THERMOSTAT_DEVICES = _schema(
    ("device_id", S),
    ("firmware_version", S),
    ("last_seen_timestamp", L),
    ("battery_level", I),
    ("connectivity_status", S),
    ("location", LOCATION),
    ("runtime_history", ArrayType(RUNTIME_ENTRY, True)),
)

# A bulk device response as landed from the partner API.
DEVICE_BULK_RESPONSE = _schema(
    ("requested", L),
    ("found", L),
    ("missing", ArrayType(S, True)),
    ("devices", ArrayType(THERMOSTAT_DEVICES, True)),
)

GRID_DEMAND = _schema(
    ("period", DateType()),
    ("iso_market", S),
    ("region", S),
    ("demand_mwh", D),
    ("avg_temperature_f", D),
)

GRID_PAYLOADS = _schema(
    ("payload_id", L),
    ("iso_market", S),
    ("request_start", S),
    ("request_end", S),
    ("body", S),
    ("fetched_at", TS),
)

# JSON layout of one grid API response body; values arrive as text.
GRID_BODY = _schema(
    (
        "response",
        _schema(("data", ArrayType(_schema(("period", S), ("value", S)), True))),
    ),
)

RAW_SCHEMAS = {
    "portal_signups": PORTAL_SIGNUPS,
    "crm_customers": CRM_CUSTOMERS,
    "crm_enrollments": CRM_ENROLLMENTS,
    "partners": PARTNERS,
    "programs": PROGRAMS,
    "dr_events": DR_EVENTS,
    "interval_reads": INTERVAL_READS,
    "meter_history": METER_HISTORY,
    "thermostat_devices": THERMOSTAT_DEVICES,
    "grid_demand": GRID_DEMAND,
    "grid_payloads": GRID_PAYLOADS,
}

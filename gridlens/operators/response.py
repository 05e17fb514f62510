"""Thermostat reports compared with measured reductions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCOUNT_EVENT = ["utility_account_id", "event_id"]


def device_response_check(performance: DataFrame, portal: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per account and event, whether devices, meters, both or neither show a response.

    ``device_only`` points to false reports or a faulty meter, ``meter_only`` to lost
    telemetry. A device belongs to every account it was signed up under. Accounts
    without a device that reported on the event's day have no row.
    """
    measured = performance.groupBy(*ACCOUNT_EVENT).agg(
        F.min("event_date").alias("event_date"), F.count(F.lit(1)).alias("meters"), F.count_if("responded_flag").alias("meters_responded"),
    )
    reported = telemetry.where("responded_to_event IS NOT NULL").groupBy("device_id", F.col("runtime_date").alias("event_date"))
    reported = reported.agg(F.bool_or("responded_to_event").alias("responded"))
    owned = portal.select("utility_account_id", F.col("device_serial").alias("device_id")).distinct()
    # Devices are counted by account and day before they meet the events, so an account with very many devices stays small.
    days = owned.join(reported, "device_id").groupBy("utility_account_id", "event_date").agg(
        F.count(F.lit(1)).alias("devices_reporting"), F.count_if("responded").alias("devices_responded"),
    )
    device, meter = F.col("devices_responded") > 0, F.col("meters_responded") > 0
    outcome = F.when(device & meter, "confirmed").when(device, "device_only").when(meter, "meter_only").otherwise("no_response")
    return measured.join(days, ["utility_account_id", "event_date"]).select(
        *ACCOUNT_EVENT, "event_date", "devices_reporting", "devices_responded", "meters", "meters_responded", outcome.alias("outcome"),
    )

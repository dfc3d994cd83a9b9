"""Load on gateways and access points, and the movement of phones between them."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.analytics import network
from cellmeter.sources.tables import flow_records


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of traffic and phone counts by network, category and status, for dashboards.

    `network` is the part of the access point after its first colon. Empty strings become null, which is
    a valid grouping value, so the `rolled_up` bitmask identifies subtotals: 4 if the row aggregates over
    networks, 2 over categories and 1 over statuses. `phone_count` is exact at every level.
    """
    return network.traffic_cube(flow_records(spark, data_dir))


def access_point_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each access point's busiest hour, for capacity planning.

    One row per `access_point`. `busy_hour` is the start of the peak clock hour (earliest on ties), with traffic
    `busy_flow` and phone count `busy_phones`. `total_flow` and `active_hours` are included for comparison.
    """
    return network.busy_hours(flow_records(spark, data_dir))


def gateway_p95_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway's monthly 95th-percentile load, used for link sizing and billing.

    One row per `ip` and `log_month`. The month has `slot_count` five-minute slots, of which `used_slots`
    have records; the rest count as zero load. `p95_flow` is the nearest-rank 95th percentile of slot
    load, and `peak_flow` is the maximum.
    """
    return network.gateway_p95_load(flow_records(spark, data_dir))


def access_point_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers between access points to identify which ones are adjacent.

    A handover is two consecutive records for a phone, at different access points and at most 30 minutes
    apart. One row per `from_point` and `to_point`, with its `handover_count` and `phone_count`.
    """
    return network.handovers(flow_records(spark, data_dir))


def peak_concurrent_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak of concurrent phones on each gateway, for sizing its session capacity.

    A phone counts as online for five minutes after each record. One row per `ip` and `log_day`: `peak_phones`
    is the maximum concurrency at the start of any of that day's records, first reached at `peak_at`.
    """
    return network.peak_concurrent_phones(flow_records(spark, data_dir))


def roaming_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group access points into roaming zones and sum each zone's traffic.

    Two access points share an edge if at least two phones made a handover between them, in either direction.
    A zone is a connected component of this graph. One row per `access_point`, with `zone_name` (the zone's
    first access point by name), `zone_size` and `zone_flow`.
    """
    return network.roaming_zones(flow_records(spark, data_dir))

"""Test physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest

from cellmeter.queries import catalog
from cellmeter.session import settings

# Queries that run as a single plan from archive table to result, mapped to the columns they should scan.
LAZY_QUERIES = {
    "sum_by_phone": {"line"},
    "deduplicated_totals": {"line"},
    "prefix_rollup": {"line"},
    "top_phones_per_bucket": {"line"},
    "rolling_usage": {"phone", "started_at", "up_flow", "down_flow"},
    "phone_sessions": {"phone", "started_at", "up_flow", "down_flow"},
    "weekly_retention": {"phone", "started_at", "up_flow", "down_flow"},
    "gateway_p95_load": {"ip", "started_at", "up_flow", "down_flow"},
    "peak_concurrent_phones": {"ip", "phone", "started_at"},
    "access_point_handovers": {
        "phone",
        "access_point",
        "started_at",
        "flow_id",
        "received_at",
    },
    "top_sites_per_category": {"category", "host", "phone", "up_flow", "down_flow"},
    "site_error_rates": {"host", "status", "phone"},
    "traffic_cube": {
        "access_point",
        "category",
        "status",
        "phone",
        "up_flow",
        "down_flow",
    },
}


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""

    def explain(name: str) -> str:
        conf_overrides = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with settings(spark, conf_overrides):
            catalog()[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("name", "columns"), LAZY_QUERIES.items())
def test_column_pruning_and_partial_aggregation_precede_first_shuffle(
    plan_of, name, columns
):
    plan = plan_of(name)
    scan_stages = [stage for stage in plan.split("Exchange ") if "FileScan" in stage]
    assert scan_stages
    for stage in scan_stages:
        assert "HashAggregate" in stage.partition("FileScan")[0]
        assert (
            set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", stage)[1]))
            == columns
        )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_null_filters_are_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [IsNotNull(phone), IsNotNull(started_at)]" in plan_of(
        "phone_sessions"
    )


@pytest.mark.parametrize(
    "name", ["top_sites_per_category", "top_phones_per_bucket", "top_phone_evidence"]
)
def test_top_n_applies_partial_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "usage_concentration",
        "report_rank_changes",
        "approx_category_overlap",
        "similar_sites",
        "sort_report",
    ],
)
def test_ranking_and_pairwise_queries_avoid_single_partition_and_cross_join(
    plan_of, name
):
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan_of(name))

"""Tests that jobs return the same results when executors lose their cached blocks between any two writes."""

import pytest

from cellmeter import storage
from cellmeter.operators.pagerank import pagerank
from cellmeter.queries import catalog
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(autouse=True)
def losing_caches(spark, monkeypatch):
    original_write = storage.write_parquet
    unpersisted = []

    def unpersist_and_write(*args, **kwargs):
        for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            unpersisted.append(rdd.unpersist(True))
        original_write(*args, **kwargs)

    monkeypatch.setattr(storage, "write_parquet", unpersist_and_write)
    yield
    assert unpersisted


@pytest.mark.parametrize(
    "name", ["traffic_report", "replace_redelivered_files", "stream_retry_matches"]
)
def test_jobs_recompute_lost_cached_blocks(spark, awkward_dir, name):
    assert_matches_sql(catalog()[name](spark, awkward_dir), name, awkward_dir)


def test_pagerank_recovers_from_last_checkpoint(spark):
    edges = [(0, 1, 1), (1, 0, 2), (1, 2, 1), (2, 0, 1), (0, 3, 1)]
    scores = pagerank(
        spark.range(4).toDF("node"),
        spark.createDataFrame(edges, ["source", "target", "weight"]),
    )
    assert_same_rows(
        scores,
        list(brute_force.pagerank(list(range(4)), edges).items()),
        tolerance=1e-8,
    )

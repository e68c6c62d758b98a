"""Test that approximate results stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from cartloom.definitions import resolve_definition
from cartloom.estimates import queries, sketches
from tests.support import run_reference_query, run_duckdb, sorted_rows


@pytest.fixture(params=["sample_shop", "odd_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, shop):
    sql = f"""
        SELECT category, date_trunc('week', event_time)::DATE AS week, count(*), count(DISTINCT user_id)
        FROM ({resolve_definition("timed_actions")}) JOIN shop_items USING (item_id)
        WHERE category IS NOT NULL GROUP BY category, ROLLUP (week)
    """
    estimates = sorted_rows(queries.approx_category_reach(spark, shop))
    for estimate, exact in zip(
        estimates, sorted_rows(run_duckdb(shop, sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def check_heavy_hitters(estimates, events):
    dimensions = ("item", "user", "host")
    total = len(events)
    exact_counts = Counter(
        (dimension, str(key))
        for row in events
        for dimension, key in zip(dimensions, row)
        if key is not None
    )
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[:2] for row in estimates
    }
    for dimension, key, estimate, total_events in estimates:
        assert total_events == total and exact_counts[dimension, key] >= 0.004 * total
        assert abs(estimate - exact_counts[dimension, key]) <= 0.0005 * total


def test_heavy_hitters(spark, shop):
    events = run_reference_query(shop, "log_events").select(
        ["item_id", "user_id", "client_host"]
    )
    check_heavy_hitters(
        sorted_rows(queries.approx_heavy_hitters(spark, shop)), sorted_rows(events)
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    events_df = spark.range(0, 200_000, 1, 5).selectExpr(
        "if(id % 3 = 0, NULL, id % 150) AS item_id",
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS user_id",
        "string(if(id % 3 = 0, 0, id)) AS client_host",
    )
    check_heavy_hitters(
        sorted_rows(sketches.find_heavy_hitters(events_df)), sorted_rows(events_df)
    )


def check_quantiles(estimates, events):
    assert len(estimates) == 3 * events.server_name.nunique()
    for server, percentile, count, size in estimates:
        sizes = events.response_size[events.server_name == server].to_numpy()
        assert count == len(sizes) and size in sizes
        assert (
            np.mean(sizes < size) - 0.001
            <= percentile / 100
            <= np.mean(sizes <= size) + 0.001
        )


def test_quantiles_are_observed_sizes_within_rank_error(spark, shop):
    events = (
        run_reference_query(shop, "log_events")
        .select(["server_name", "response_size"])
        .drop_null()
        .to_pandas()
    )
    check_quantiles(
        sorted_rows(queries.approx_response_size_quantiles(spark, shop)), events
    )


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    events_df = spark.range(0, 300_000, 1, 5).selectExpr(
        "string(id % 3 = 0) AS server_name",
        "int(pow(pmod(xxhash64(id), 20000), 2)) AS response_size",
    )
    check_quantiles(
        sorted_rows(sketches.estimate_size_quantiles(events_df)),
        events_df.toArrow().to_pandas(),
    )

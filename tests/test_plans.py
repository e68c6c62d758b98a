"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from cartloom.queries import QUERIES
from tests.support import executed_plan, session_settings


@pytest.fixture
def plan_of(spark, odd_shop):
    def get_plan(query_name):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            return executed_plan(QUERIES[query_name](spark, odd_shop))

    return get_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("abandoned_carts")
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan))
    assert (
        "EqualTo(action_type,AddtoCart)" in pushed_filters
        and "IsNotNull(item_id)" in pushed_filters
    )
    assert not re.search(r"ReadSchema: \S*(access_path|preference|item_name)", plan)


def test_log_line_is_parsed_once_and_only_for_required_fields(plan_of):
    plan = plan_of("category_revenue")
    assert plan.count("split(raw_line") == 1 and plan.count("item_id=(") == 1
    assert "HTTP/" not in plan


@pytest.mark.parametrize("name", ["event_recommendations", "action_log_lookup"])
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    plan_of, many_tasks, name
):
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan_of(name))


def test_global_row_numbering_avoids_single_partition(plan_of, many_tasks):
    assert "SinglePartition" not in plan_of("catalog_renumber_export")


def test_pair_shuffle_partitions_by_home_column_only(plan_of):
    plan = plan_of("item_similarity")
    assert re.search(r"hashpartitioning\(_home#\d+L, \d+\)", plan)
    assert not re.search(r"hashpartitioning\([^\n]*(item|audience|factor)[12]#", plan)

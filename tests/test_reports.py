"""Boundary tests for each report, using small synthetic inputs and hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from cartloom.reports import queries
from tests.support import assert_same_rows, format_log_time, make_log_line, write_shop

MONDAY = date(2024, 3, 4)
ITEMS = [
    (1, "Cup", 10, "Tea"),
    (2, "Pot", 30, "Tea"),
    (3, "Bag", 20, None),
    (4, "Gift", None, "Toys"),
]


def day(offset):
    return MONDAY + timedelta(offset)


def at(days=0, hours=0, minutes=0, seconds=0):
    return datetime(2024, 3, 4) + timedelta(days, seconds, minutes=minutes, hours=hours)


def make_log_event(user, request, time=at(), **fields):
    return MONDAY, make_log_line(user, request, time=time, **fields)


def make_purchase_event(user, item, quantity, time=at()):
    return make_log_event(user, f"Buy?item_id={item}&quantity={quantity}", time)


def make_action_row(user, action_type, time=at(), item=1, path=None):
    return (
        user,
        action_type,
        path,
        format_log_time(time) if time else None,
        1,
        item,
        MONDAY,
    )


@pytest.fixture
def check(spark, tmp_path):
    def run_and_compare(query, expected, **tables):
        assert_same_rows(
            query(spark, write_shop(tmp_path, **{"shop_items": ITEMS, **tables})),
            expected,
        )

    return run_and_compare


def test_gap_of_exactly_30_minutes_does_not_end_session(check):
    log = [
        make_log_event(1, "View?item_id=1"),
        make_purchase_event(1, 1, 1, at(minutes=30)),
        make_log_event(1, "Login", at(minutes=60, seconds=1)),
    ]
    login_time = at(minutes=60, seconds=1)
    check(
        queries.user_sessions,
        [
            (1, 1, at(), at(minutes=30), 2, 1, 1),
            (1, 2, login_time, login_time, 1, 0, 0),
        ],
        access_log=log,
    )


def test_flags_crawler_when_15_requests_span_59_seconds_but_not_60(check):
    log = [
        make_log_event(user, "View", at(seconds=30 + second))
        for user in (59, 60)
        for second in [0] * 14 + [user]
    ]
    check(queries.crawler_accounts, [(59, 15, at(seconds=30), 15, 1)], access_log=log)


def test_search_conversion_window_is_30_minutes_inclusive(check):
    searches = [
        make_log_event(1, f"search?q={term}", at(seconds=n))
        for n, term in enumerate(["Tea+Pot", "+tea pot", "+"])
    ]
    log = [*searches, make_purchase_event(1, 1, 1, at(minutes=30, seconds=1))]
    check(queries.search_term_conversion, [("tea pot", 2, 1, 1, 0.5)], access_log=log)


def test_attribution_window_is_7_days_inclusive_and_breaks_ties_by_smallest_path(check):
    touchpoints = [
        (at(seconds=-1), "old"),
        (at(), "portal"),
        (at(7), "etc"),
        (at(7), "direct"),
    ]
    log = [
        *(make_action_row(1, "View", time, path=path) for time, path in touchpoints),
        make_action_row(1, "Buy", at(7)),
        make_action_row(2, "Buy"),
    ]
    check(
        queries.access_path_attribution,
        [("portal", 1, 0), ("direct", 0, 1), (None, 1, 1)],
        action_log=log,
    )


def test_active_users_are_counted_over_rolling_7_and_28_calendar_days(check):
    expected = [
        (day(0), 1, 1, 1, 1),
        (day(6), 1, 2, 2, 1),
        (day(7), 1, 2, 3, 1),
        (day(28), 1, 1, 3, 1),
    ]
    check(
        queries.active_users,
        expected,
        action_log=[make_action_row(n, "View", at(n)) for n in (0, 6, 7, 28)],
    )


def test_cohorts_begin_on_monday(check):
    log = [
        make_action_row(1, "View", at(seconds=-1)),
        make_action_row(1, "View"),
        make_action_row(2, "View", at(-7)),
        make_action_row(3, "View"),
    ]
    expected = [
        (day(-7), 0, 2, 2, 1.0),
        (day(-7), 1, 1, 2, 0.5),
        (day(0), 0, 1, 1, 1.0),
    ]
    check(queries.weekly_retention, expected, action_log=log)


def test_hour_bands_use_local_hour_and_exclude_upper_bound(check):
    log = [make_log_event(1, "Buy", at(hours=4, seconds=-1), zone="+0900")]
    log += [make_log_event(1, "View", at(hours=4)), make_log_event(1, "View", None)]
    empty_bands = [
        (*band, 0, 0, 0, 0.0)
        for band in ((6, 9), (9, 11), (11, 14), (14, 16), (16, 18), (18, 21), (21, 24))
    ]
    check(
        queries.hour_band_traffic,
        [(0, 4, 1, 1, 1, 0.5), (4, 6, 1, 0, 1, 0.5), *empty_bands],
        access_log=log,
    )


def test_error_rates_count_by_status_class_and_utc_date(check):
    log = [
        make_log_event(1, "View", at(hours=8), zone="+0900", status=status)
        for status in (299, 399, 400, 599, 600)
    ]
    check(
        queries.server_error_rates,
        [("web-1", day(-1), 5, 1, 1, 1, 0.2, 2560)],
        access_log=log,
    )


def test_null_action_is_not_treated_as_subtotal(check):
    expected = [
        *((level, "Buy", None, 1, 1, 0.5) for level in ("both", "action")),
        *((level, None, None, 1, 0, 0.5) for level in ("both", "action")),
        *((level, None, None, 2, 1, 1.0) for level in ("path", "total")),
    ]
    check(
        queries.action_mix,
        expected,
        action_log=[make_action_row(1, "Buy"), make_action_row(None, None)],
    )


def test_referrers_are_grouped_by_host_ignoring_case_and_port(check):
    line = make_log_line(1, "Buy")
    lines = [
        line,
        line.replace("shop.example/", "SHOP.example:81?x"),
        line.replace("https://shop.example/", "-"),
    ]
    expected = [("shop.example", "Browser", 2, 1, 2), (None, "Browser", 1, 1, 1)]
    check(
        queries.traffic_sources, expected, access_log=[(MONDAY, line) for line in lines]
    )


def test_funnel_steps_may_be_simultaneous_but_not_out_of_order(check):
    log = [
        make_action_row(1, action_type) for action_type in ("View", "AddtoCart", "Buy")
    ]
    log += [
        make_action_row(2, "AddtoCart"),
        make_action_row(2, "View", at(seconds=1)),
        make_action_row(2, "Buy", at(1)),
    ]
    log += [make_action_row(2, "View", item=9)]
    check(
        queries.purchase_funnel,
        [("Tea", 2, 1, 1, 0.5, 1.0), (None, 1, 0, 0, 0.0, None)],
        action_log=log,
    )


def test_cart_additions_at_or_before_purchase_are_not_abandoned(check):
    log = [
        make_action_row(1, "AddtoCart"),
        make_action_row(1, "Buy"),
        *[make_action_row(1, "AddtoCart", at(seconds=1))] * 2,
    ]
    check(
        queries.abandoned_carts,
        [(1, 1, 2, at(seconds=1), at(seconds=1), True, 10)],
        action_log=log,
    )


def test_revenue_accumulates_per_category_including_null(check):
    log = [
        make_purchase_event(1, 1, 2),
        make_purchase_event(1, 2, 1, at(1, seconds=-1)),
        make_purchase_event(1, 1, 1, at(1)),
        make_purchase_event(1, 3, 1),
        make_purchase_event(1, 4, 1),
    ]
    expected = [
        ("Tea", day(0), 2, 3, 50, 50),
        ("Tea", day(1), 1, 1, 10, 60),
        (None, day(0), 1, 1, 20, 20),
    ]
    check(queries.category_revenue, expected, access_log=log)


def test_price_is_effective_from_file_date(check):
    records = [
        (1, day(1), "1,Cup,99,Tea"),
        (2, day(1), "1,Cup,15,Tea"),
        (3, day(2), "1,Cup,,Tea"),
    ]
    log = [
        make_purchase_event(1, 1, 1, at(1, seconds=-1)),
        make_purchase_event(1, 1, 2, at(1)),
        make_purchase_event(1, 1, 4, at(2)),
    ]
    check(
        queries.revenue_at_historic_price,
        [(1, 7, 4, 40, 70)],
        access_log=log,
        item_records=records,
    )


def test_revenue_ranking_breaks_ties_by_item_id(check):
    expected = [(3, 40, 1, 40, 0.4), (1, 30, 2, 70, 0.7), (2, 30, 3, 100, 1.0)]
    check(
        queries.item_revenue_concentration,
        expected,
        access_log=[
            make_purchase_event(1, 2, 1),
            make_purchase_event(1, 1, 3),
            make_purchase_event(1, 3, 2, None),
        ],
    )


def test_tied_customers_get_same_quintiles(check):
    expected = [
        (1, day(0), 1, 10, 1, 1, 2),
        (2, day(0), 1, 10, 1, 1, 2),
        (3, day(1), 1, 0, 4, 1, 1),
    ]
    check(
        queries.customer_value,
        expected,
        access_log=[
            make_purchase_event(1, 1, 1),
            make_purchase_event(2, 1, 1),
            make_purchase_event(3, 4, 1, at(1)),
        ],
    )


def test_median_is_interpolated_for_even_number_of_ratings(check):
    ratings = [
        (1, 1, 1, day(0)),
        (1, 1, 2, None),
        (None, 1, 5, day(1)),
        (2, 1, 5, None),
        (3, 1, 6, day(9)),
    ]
    expected = [
        (1, 4, 2, [1, 1, 0, 0, 2], 3.25, 3.5, day(1)),
        (2, 0, 0, [0] * 5, None, None, None),
    ]
    check(queries.item_rating_summary, expected, ratings=ratings, shop_items=ITEMS[:2])


def test_lookup_matches_catalog_item_with_null_category(check):
    expected = [
        (1, 3, "View", at(), "Bag", 20, None, None, None, True, False),
        (None, 9, "View", None, None, None, None, None, None, False, False),
    ]
    check(
        queries.action_log_lookup,
        expected,
        action_log=[
            make_action_row(1, "View", item=3),
            make_action_row(None, "View", None, 9),
        ],
    )


def test_row_can_fail_multiple_quality_checks(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path, ratings=[(None, 9, 6, None)] * 3 + [(1, 1, 5, None)], shop_items=ITEMS
    )
    failure_counts = {
        "unknown_user": 1,
        "unknown_item": 3,
        "repeated_row": 2,
        "missing_id": 3,
        "bad_rating": 3,
    }
    report_df = queries.input_quality_report(spark, shop_dir).filter("total_rows > 0")
    assert_same_rows(
        report_df,
        [("ratings", name, 4, count) for name, count in failure_counts.items()],
    )


def test_search_counts_toward_category_only_on_exact_name_match(check):
    requests = ["search?q=Tea", "search?q=tea"]
    requests += [
        "Buy?item_id=1",
        "Search?item_id=2",
        "Buy?item_id=3",
        "ItemSearch?item_id=4",
    ]
    expected = [(1, "Tea", 5.4, 3, 1), (1, "Toys", 1.8, 1, 1)]
    check(
        queries.user_category_interest,
        expected,
        access_log=[make_log_event(1, request) for request in requests],
    )

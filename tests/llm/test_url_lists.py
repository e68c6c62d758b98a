"""Tests for URL blocklists and allowlists. All sites and list entries are synthetic."""

import random
from datetime import date, datetime, timedelta

from cartloom.llm import url_lists
from tests.support import assert_same_rows, executed_plan, make_df

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)
CAPTURES_SCHEMA = "n int, url string, fetched_at timestamp, pattern string, day string, verdict string"


def day(day_offset):
    return None if day_offset is None else date(2024, 1, 1) + timedelta(day_offset)


def noon(day_offset):
    return datetime(2024, 1, 1, 12) + timedelta(day_offset)


def make_list_history(spark, entries):
    return make_df(
        spark,
        ENTRIES_SCHEMA,
        [(*entry, day(start), day(end)) for *entry, start, end in entries],
    )


def get_verdicts(spark, captures, entries):
    captures_df = make_df(
        spark,
        CAPTURES_SCHEMA,
        [
            (n, *capture, "extra", "extra", "extra")
            for n, capture in enumerate(captures)
        ],
    )
    result_df = url_lists.apply_url_lists(
        captures_df, make_list_history(spark, entries)
    )
    assert result_df.columns == captures_df.columns
    return result_df.orderBy("n").select("verdict.*")


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "Bad.example.", "block", 0, None),
        ("a", "https://bad.example/", "remove", 10, None),
        *[
            ("a", "bad.example", action, 20, end)
            for action, end in [("allow", None), ("block", 22), ("block", 25)] * 2
        ],
        (None, "bad.example/x/", "allow", 5, None),
        ("b", "brief.example", "block", 5, 5),
        *[
            ("b", None, "block", 1, None),
            ("b", "", "block", 1, None),
            ("b", "x.example", "block", None, None),
        ],
        *[("b", "x.example", None, 1, None), ("b", "x.example", "warn", 1, None)],
    ]
    expected = [
        ("a", "bad.example", "block", day(0), day(10)),
        ("a", "bad.example", "block", day(20), day(25)),
        (None, "bad.example/x", "allow", day(5), None),
    ]
    assert_same_rows(
        url_lists.build_validity_intervals(make_list_history(spark, entries)), expected
    )


def test_intervals_are_half_open_with_utc_midnight_boundaries(spark):
    start = datetime(2024, 1, 11)
    end = datetime(2024, 1, 21)
    one_second = timedelta(seconds=1)
    fetch_times = [start - one_second, start, end - one_second, end, None]
    entries = [
        ("a", "bad.example", "block", 10, 20),
        ("a", "worse.example", "block", 10, None),
    ]
    captures = [("http://bad.example/", time) for time in fetch_times] + [
        ("http://worse.example/", None)
    ] * 2
    blocked = [
        row["blocked"] for row in get_verdicts(spark, captures, entries).collect()
    ]
    assert blocked == [False, True, True, False, False, True, True]


def test_patterns_match_subdomains_and_subpaths_after_url_normalization(spark):
    entries = [
        ("a", pattern, "block", 0, None)
        for pattern in ("bad.example", "ok.example/a+b/ads", "[::1]")
    ]
    expected = {
        "HTTPS://user:x@WWW.Bad.Example.:8080/page?x#y": True,
        " //bad.example ": True,
        "http://ok.example//a+b/./x/../%61ds/1": True,
        "http://[::1]:80/": True,
        "http://bad.example/%zz" + "/deep" * 3000: True,
        "http://notbad.example/": False,
        "http://bad.example@ok.example/?u=http://bad.example": False,
        "http://ok.example/a+b/adsense": False,
        "http://ok.example/a+b/Ads": False,
        "": False,
        "://": False,
        None: False,
    }
    rows = get_verdicts(spark, [(url, noon(1)) for url in expected], entries).collect()
    assert dict(zip(expected, (row["blocked"] for row in rows))) == expected


def test_verdicts_match_history_replay(spark, many_tasks):
    rng = random.Random(3)
    locations = [
        (host, path)
        for host in ("x.test", "a.x.test", "b.a.x.test", "y.test")
        for path in ("", "/p", "/p/q")
    ]
    entries = [
        (
            rng.choice("ab"),
            rng.choice(locations),
            rng.choice(url_lists.ACTIONS),
            start,
            rng.choice([None, start + 9]),
        )
        for start in range(0, 120, 2)
    ]
    captures = [(rng.choice(locations), rng.randrange(-5, 130)) for _ in range(400)]

    def is_blocked(host, path, fetch_day):
        latest_entries = {
            (name, location): (action, end)
            for name, location, action, start, end in entries
            if start <= fetch_day
        }
        matching_rules = [
            (domain.count(".") + prefix.count("/"), action == "block")
            for (_, (domain, prefix)), (action, end) in latest_entries.items()
            if action != "remove" and (end is None or fetch_day < end)
            if host.endswith(domain) and path.startswith(prefix)
        ]
        return max(matching_rules, default=(0, False))[1]

    result_df = get_verdicts(
        spark,
        [
            (f"https://{host}{path}/page", noon(fetch_day))
            for (host, path), fetch_day in captures
        ],
        [(name, "".join(location), *rest) for name, location, *rest in entries],
    )
    assert not any(
        operator in executed_plan(result_df) for operator in ("Cartesian", "NestedLoop")
    )
    assert [row["blocked"] for row in result_df.collect()] == [
        is_blocked(*location, fetch_day) for location, fetch_day in captures
    ]


def test_handles_empty_lists_and_empty_captures(spark):
    assert_same_rows(
        get_verdicts(spark, [("http://x.test/", noon(0))], []),
        [(False, None, None, None, None, None)],
    )
    assert get_verdicts(spark, [], [("a", "x.test", "block", 0, None)]).isEmpty()


def test_hot_domain_with_daily_rule_changes_matches_one_rule_per_capture(
    spark, many_tasks
):
    entries = [
        (name, "hot.test", ("allow", "block")[start % 2], start, None)
        for name in ("a", None)
        for start in range(2000)
    ]
    captures_df = spark.range(60_000).selectExpr(
        "id % 2000 AS number",
        "'https://hot.test/' || id AS url",
        "timestamp_seconds(1704110400 + 86400 * (id % 2000)) AS fetched_at",
    )
    result_df = url_lists.apply_url_lists(
        captures_df, make_list_history(spark, entries)
    )
    is_correct = "verdict.blocked = (number % 2 = 1) AND verdict.valid_from = DATE'2024-01-01' + int(number)"
    assert tuple(
        result_df.selectExpr("count(*)", f"count_if({is_correct})").first()
    ) == (60_000, 60_000)

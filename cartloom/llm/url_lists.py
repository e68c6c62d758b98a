"""Point-in-time matching of crawled URLs against blocklists and allowlists, as of each page's fetch.

A list is a changelog of ``list_name, pattern, action, listed_on, expires_on`` entries. A pattern is a
domain with an optional path, and also matches its subdomains and subpaths. The action is ``block``,
``allow``, or ``remove``, which deletes the pattern from that list. Dates are in UTC.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.times import utc_date
from cartloom.llm.columns import expand_struct, skew_join
from cartloom.operators.joins import lookup
from cartloom.storage.scratch import materialize

# In increasing order of precedence, for breaking ties between entries with the same list, pattern and date.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"(?is)^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_MAX_DATE = "9999-12-31"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``[valid_from, valid_to)`` intervals with their ``list_name``, normalised ``pattern`` and ``action``.

    An interval ends when its entry expires or is superseded by a later one for the same list and pattern;
    otherwise ``valid_to`` is null. Entries without a date, a domain or a known action are ignored. Ties
    are broken by ``ACTIONS`` precedence, then by latest expiry. This leaves one entry per list, pattern
    and day, so history size is bounded by the date range regardless of duplicate rows.
    """
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    expires_on = F.col("expires_on").cast("date")
    entry = F.struct(
        precedence, expires_on.isNull(), expires_on.alias("expires_on"), "action"
    ).alias("entry")
    valid_entries = entries.filter(
        F.col("listed_on").isNotNull() & (precedence > 0)
    ).select(
        "list_name",
        F.col("listed_on").cast("date").alias("valid_from"),
        entry,
        expand_struct(_parse_url("pattern")),
    )
    daily_entries = (
        valid_entries.filter(F.size("labels") > 0)
        .groupBy(
            "list_name",
            _format_pattern(F.col("labels"), F.col("segments")).alias("pattern"),
            "valid_from",
        )
        .agg(F.max("entry").alias("entry"))
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    )
    valid_to = F.least(next_valid_from, F.col("entry.expires_on")).alias("valid_to")
    intervals = daily_entries.select(
        "list_name", "pattern", "entry.action", "valid_from", valid_to
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def apply_url_lists(
    captures: DataFrame, entries: DataFrame, into: str = "verdict"
) -> DataFrame:
    """Add or replace the struct column ``into`` with the verdict for each row's ``url`` as of ``fetched_at``.

    The struct contains ``blocked`` and the matched interval's columns, which are null if nothing matches.
    Among entries active at fetch time, the pattern with the most labels and segments takes precedence,
    and ties resolve to a block. Scheme, user, port, query, fragment and host case are ignored, and
    percent-escapes and dot segments in paths are resolved. Captures with no timestamp match only
    open-ended entries. Unparseable URLs match nothing and are not blocked. Every input row is returned
    exactly once.

    Each URL is expanded into all patterns that could match it, which allows an equi-join. A pattern's
    history is searched once per distinct fetch date, regardless of the number of captures.
    """
    intervals = materialize(build_validity_intervals(entries))
    max_depths = intervals.select(expand_struct(_parse_url("pattern"))).agg(
        F.max(F.size("labels")), F.max(F.size("segments"))
    )
    max_labels, max_segments = max_depths.first()

    join_keys = {
        "url": F.col("url"),
        "day": F.coalesce(utc_date("fetched_at"), F.lit(_MAX_DATE).cast("date")),
    }
    fetches = captures.select(
        *(expr.alias(name) for name, expr in join_keys.items())
    ).distinct()
    parsed = fetches.select(*join_keys, expand_struct(_parse_url("url"))).filter(
        F.size("labels") > 0
    )
    candidates = parsed.select(
        *join_keys, F.inline(_covering_patterns(max_labels or 1, max_segments or 0))
    )
    matches = materialize(
        lookup(
            candidates, intervals.select("pattern").distinct(), "pattern", "left_semi"
        )
    )
    pattern_verdicts = _resolve_verdicts(
        matches.select("pattern", "day").distinct(), intervals
    )
    active_matches = lookup(matches, pattern_verdicts, ["pattern", "day"], "inner")
    verdicts = active_matches.groupBy(*join_keys).agg(
        F.max(F.struct("specificity", "verdict"))["verdict"].alias(into)
    )

    default_verdict = F.struct(
        F.lit(False).alias("blocked"),
        *(F.lit(None).alias(name) for name in intervals.columns)
    )
    return skew_join(captures.drop(into), verdicts, join_keys).withColumn(
        into, F.coalesce(into, default_verdict)
    )


def _resolve_verdicts(pattern_days: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the ``verdict`` across all lists for each distinct ``pattern`` and ``day`` with an active interval.

    This is an as-of join: lookup dates and intervals are unioned and sorted per list and pattern, then
    the latest interval is forward-filled. Each window partition has at most two rows per date.
    """
    partition_cols = ["list_name", "pattern"]
    interval_starts = intervals.select(
        *partition_cols,
        F.col("valid_from").alias("day"),
        F.struct(*intervals.columns).alias("begun")
    )
    lookup_days = lookup(
        pattern_days, intervals.select(*partition_cols).distinct(), "pattern", "inner"
    )
    as_of_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("day", F.isnull("begun"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    verdict = F.struct((F.col("latest.action") == "block").alias("blocked"), "latest.*")
    return (
        interval_starts.unionByName(lookup_days, allowMissingColumns=True)
        .withColumn("latest", F.last("begun", ignorenulls=True).over(as_of_window))
        .filter(
            "begun IS NULL AND latest IS NOT NULL AND (latest.valid_to IS NULL OR day < latest.valid_to)"
        )
        .groupBy("pattern", "day")
        .agg(F.max(verdict).alias("verdict"))
    )


def _parse_url(url_col: str) -> Column:
    """Parse a URL or pattern into a struct of host ``labels`` and path ``segments``."""

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        child = F.array_append(path, segment)
        return (
            F.when(segment == "..", parent)
            .when(segment.isin("", "."), path)
            .otherwise(child)
        )

    labels = F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )
    path = F.trim(F.regexp_extract(url_col, _URL_PATTERN, 2))
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    segments = F.aggregate(
        F.split(decoded, "/"), F.array().cast("array<string>"), resolve_segment
    )
    return F.struct(labels.alias("labels"), segments.alias("segments"))


def _format_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_patterns(max_labels: int, max_segments: int) -> Column:
    """Generate every ``pattern`` matching a parsed URL, up to the longest listed, with its ``specificity``."""

    def build_pattern(n_labels: Column, n_segments: Column) -> Column:
        pattern = _format_pattern(
            F.slice("labels", -n_labels, n_labels), F.slice("segments", 1, n_segments)
        )
        return F.struct(
            pattern.alias("pattern"), (n_labels + n_segments).alias("specificity")
        )

    label_counts = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    segment_counts = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_segments))
    )
    return F.flatten(
        F.transform(
            label_counts,
            lambda n: F.transform(segment_counts, lambda m: build_pattern(n, m)),
        )
    )

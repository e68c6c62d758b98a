"""Parsing and serialization of the raw web server access log.

Each line is split on single spaces into zero-indexed tokens::

    0    1 2 3            4      5          6    7      8       9...
    host - - [date:time   zone]  preference user method request HTTP/1.0 status size referrer server path agent

A line is an *event* if it has at least nine tokens, a numeric preference and a numeric user ID.
Any other line is *malformed*. Search terms may contain spaces, so the fields after the request
are indexed from the protocol token instead of from the start of the line.
"""

import functools
import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.actions import SEARCH, is_action
from cartloom.functions.text import (
    NUMBER_PATTERN,
    SMALL_NUMBER_PATTERN,
    full_match,
    number,
    parse_int,
)
from cartloom.functions.times import parse_bracketed_timestamp, format_log_timestamp

SEARCH_ACTION = "search"
SEARCH_PREFIX = f"{SEARCH_ACTION}?q="
PROTOCOL = "HTTP/1.0"
RESPONSE_FIELDS = (
    "http_status",
    "response_size",
    "referrer",
    "server_name",
    "url_path",
    "user_agent",
)

_EVENT_PATTERN = rf"\A(?:[^ ]*+ ){{5}}{SMALL_NUMBER_PATTERN} {NUMBER_PATTERN} [^ ]*+ "
_ACTION_LETTER = "[A-Za-z0-9_]"


def is_event() -> Column:
    """Return whether ``raw_line`` is a well-formed event."""
    return F.col("raw_line").rlike(_EVENT_PATTERN)


def why_malformed() -> Column:
    """Return the reason code for the first validation check that a malformed ``raw_line`` fails."""
    tokens = F.split("raw_line", " ", 10)
    return (
        F.when(F.size(tokens) < 9, "too_short")
        .when(~full_match(F.get(tokens, 6), NUMBER_PATTERN), "bad_user")
        .otherwise("bad_preference")
    )


def has_status_class(base_status: int) -> Column:
    """Return whether the HTTP status is in the class starting at ``base_status``, e.g. 500 for 5xx."""
    return F.col("http_status").between(base_status, base_status + 99)


def parse_events(lines: DataFrame, normalise_search: bool = False) -> DataFrame:
    """Parse ``raw_line`` rows into events using ``with_fields``, dropping malformed lines.

    Searches are logged as ``search``. With ``normalise_search`` they are mapped to ItemSearch and weighted as such.
    """
    events = with_fields(lines.filter(is_event()))
    return (
        events.replace(SEARCH_ACTION, SEARCH, "action_type")
        if normalise_search
        else events
    )


def parse_actions(lines: DataFrame, *actions: str) -> DataFrame:
    """Parse events of the given action types, filtering on the raw text first to avoid parsing other lines."""
    contains_action = functools.reduce(
        operator.or_, (F.col("raw_line").contains(f" {action}") for action in actions)
    )
    matches_action = F.col("raw_line").rlike(
        f"{_EVENT_PATTERN}(?:{'|'.join(map(re.escape, actions))})(?!{_ACTION_LETTER})"
    )
    return with_fields(lines.filter(contains_action & matches_action))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a column for each field of ``raw_line``. Values are only meaningful for well-formed events.

    Missing or invalid fields are null. Column pruning ensures that Spark computes only the fields
    used downstream.
    """
    parsed_df = lines
    for columns in _parsing_steps():
        parsed_df = parsed_df.withColumns(columns)
    return parsed_df.select(*lines.columns, *_parsing_steps()[-1])


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines that become valid events after normalising tabs and spaces.

    The repaired text replaces ``raw_line``, and the original is preserved in ``rejected_line``.
    """
    normalised_line = F.trim(F.regexp_replace("raw_line", "[ \t]+", " "))
    rejected = lines.filter(~is_event()).withColumns(
        {"rejected_line": F.col("raw_line"), "raw_line": normalised_line}
    )
    return rejected.filter(is_event())


def render_lines(events: DataFrame) -> DataFrame:
    """Serialize events to ``raw_line`` rows; the inverse of ``parse_events``.

    ``event_time``, ``preference``, ``user_id``, ``action_type``, ``item_id`` and ``search_term``
    are required. An ItemSearch is rendered as a search request for its term. Other null or missing
    fields default to a dash, except the method (defaults to GET) and the quantity (omitted).
    """

    def format_field(name: str, default: str | None = "-") -> Column:
        source_cols = [F.col(name).cast("string")] if name in events.columns else []
        return F.coalesce(*source_cols, F.lit(default).cast("string"))

    search_request = F.concat(
        F.lit(SEARCH_PREFIX), F.translate(format_field("search_term", ""), "\r\n", "  ")
    )
    quantity_param = F.concat(F.lit("&quantity="), format_field("quantity", None))
    item_request = F.concat_ws(
        "", "action_type", F.lit("?item_id="), format_field("item_id"), quantity_param
    )
    line = F.concat_ws(
        " ",
        format_field("client_host"),
        F.concat(
            F.lit("- - ["), format_log_timestamp(F.col("event_time")), F.lit(" +0000]")
        ),
        format_field("preference"),
        format_field("user_id"),
        format_field("http_method", "GET"),
        F.when(is_action(SEARCH), search_request).otherwise(item_request),
        F.lit(PROTOCOL),
        *map(format_field, RESPONSE_FIELDS),
    )
    return events.select(line.alias("raw_line"))


@functools.cache
def _parsing_steps() -> list[dict[str, Column]]:
    """Return the column expressions of each parsing step in dependency order; the last yields the event fields."""
    tokens = [F.get("_tokens", position) for position in range(10)]
    request = F.col("_request")
    remainder = F.col("_rest")
    protocol_pos = F.instr(remainder, " HTTP/")
    status, size, referrer, server, path, agent = (
        F.get("_response", position) for position in range(1, 7)
    )
    search_term = F.concat_ws(
        "",
        F.substr(request, F.lit(len(SEARCH_PREFIX) + 1)),
        F.left(remainder, protocol_pos - 1),
    )
    return [
        {"_tokens": F.split("raw_line", " ", 10)},
        {
            "_time": F.concat_ws(" ", tokens[3], tokens[4]),
            "_request": tokens[8],
            "_rest": F.concat(F.lit(" "), tokens[9]),
        },
        {
            "_item": F.regexp_extract(request, "item_id=([0-9]+)", 1),
            "_quantity": F.regexp_extract(request, "quantity=([0-9]+)", 1),
            "_response": F.when(
                protocol_pos > 0, F.split(F.substr(remainder, protocol_pos + 1), " ", 7)
            ),
        },
        {
            "client_host": tokens[0],
            "event_time": parse_bracketed_timestamp(F.col("_time")),
            "local_hour": F.substring("_time", 14, 2).try_cast("int"),
            "preference": tokens[5].try_cast("int"),
            "user_id": tokens[6].try_cast("bigint"),
            "http_method": tokens[7],
            "action_type": F.regexp_extract(request, rf"\A{_ACTION_LETTER}*", 0),
            "item_id": number(F.col("_item")),
            "quantity": parse_int(F.col("_quantity")),
            "search_term": F.when(request.startswith(SEARCH_PREFIX), search_term),
            "http_status": parse_int(status),
            "response_size": parse_int(size),
            "referrer": referrer,
            "server_name": server,
            "url_path": path,
            "user_agent": agent,
        },
    ]

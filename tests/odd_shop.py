"""A small synthetic shop dataset with boundary values, malformed text, duplicates and one bot user."""

import random
from datetime import date, datetime, timedelta

from tests.support import format_log_time, make_log_line

BOT_USER_ID = 7
USERS = [*range(1, 41), 2**40]
ITEMS = [*range(1, 37), 2**41]
# Every view of these items has the same preference value, so that they pass the score threshold.
EVEN_ITEMS = range(21, 37)
DAYS = [
    date(2024, 2, 29),
    *(date(2024, 3, day) for day in (3, 4, 10, 11, 17, 18, 24, 25, 30, 31)),
]
# Seconds after midnight, chosen to fall on both sides of minute, half-hour and day boundaries.
SECONDS = [0, 1, 59, 60, 1799, 1800, 1801, 3600, 3601, 40_000, 84_600, 86_399]

_LINE_SUFFIX = "200 7 - web-1 / Agent"
_LINE_PREFIX = "h - - [01/Mar/2024:10:00:00 +0000]"
EDGE_CASE_LINES = [
    "",
    "server restarted",
    f"{_LINE_PREFIX} 3 5 GET",
    f"{_LINE_PREFIX} 3 5 GET ",
    f"{_LINE_PREFIX}  3 5 GET View?item_id=1 HTTP/1.0 {_LINE_SUFFIX}",
    f"{_LINE_PREFIX} x ID GET View?item_id=1",
    f"{_LINE_PREFIX} -1 5 GET View?item_id=1",
    f"{_LINE_PREFIX} 1234567890 5 GET View?item_id=1",
    f"{_LINE_PREFIX} 3 1234567890123456789 GET View?item_id=1",
    f"{_LINE_PREFIX} 3 ５ GET View?item_id=1",
    f"{_LINE_PREFIX} 3\t5 GET View?item_id=1 HTTP/1.0 {_LINE_SUFFIX}",
    f"{_LINE_PREFIX} 999999999 005 GET Buy?item_id=002&quantity=999999999",
    f"{_LINE_PREFIX} 0 5 GET View?item_id=99",
    f"{_LINE_PREFIX} 3 5 GET ?item_id=1234567890123456789&item_id=3&quantity=1234567890 HTTP/1.0 - -",
    f"{_LINE_PREFIX} 3 5 GET Buy_now?item_id=ID&xitem_id=4 HTTP/2 500 12x HTTPS://Shop.Example:8080?q web-2 /  two spaces ",
    f"{_LINE_PREFIX} 3 5 GET Büy?item_id=4&quantity=0 HTTP/1.0 599 0 ftp:///x  / /slash",
    f"{_LINE_PREFIX} 3 5 GET search?q= HTTP/1.0 {_LINE_SUFFIX}",
    f"{_LINE_PREFIX} 3 5 GET search?q=+Tea  POTS+É HTTP/1.0 {_LINE_SUFFIX}",
    f"{_LINE_PREFIX} 3 5 GET search?q=no protocol",
    f"{_LINE_PREFIX} 3 5 GET View?item_id=1 HTTP/1.0 {_LINE_SUFFIX}\rwith a return",
    *(
        f"h - - {timestamp} 3 6 GET Buy?item_id=1&quantity=2 HTTP/1.0 {_LINE_SUFFIX}"
        for timestamp in (
            "[30/Feb/2024:10:00:00 +0000]",
            "[01/mar/2024:10:00:00 +0000]",
            "[01/Mar/2024:24:00:00 +0000]",
            "[1/Mar/2024:10:00:00 +0000]",
            "[01/Mar/2024:10:00:00 +09]",
            "[01/Jan/1970:00:00:00 +0900]",
            "[01/Jan/2090:00:00:00 -0330]",
        )
    ),
]
EDGE_CASE_TIMES = [
    None,
    "",
    "timestamp",
    "2024-03-04",
    "2024-02-30",
    "2024-3-4",
    "1970-01-01",
    "01/Jan/2090:00:00:00",
]
EDGE_CASE_RATING_LINES = [
    "",
    "\t\t\t",
    "1,2,3,2024-04-01",
    "1\t2\t3",
    "1\t2\t3\t2024-04-01\t",
    "1\t2\t4.5\t2024-04-01",
    "1\t2\t6\t2024-04-01",
    " 1\t2\t3\t2024-04-01",
    "-1\t2\t3\t2024-04-01",
    "001\t2\t3\t",
    "1\t3\t5\t2024-02-30",
    "1\t4\t5\t2024-04-01 ",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "한글",
    "é",
]
EDGE_CASE_ITEM_RECORDS = [
    "",
    "ID,Name,Price,Category",
    "1",
    "1,short,10",
    "1,long,10,Tea,extra",
    "x1,bad id,10,Tea",
    '1,"open quote,10,Tea',
    '1,"closed"early,10,Tea',
    '"2","a ""b"", c\\","-10",""',
    '3,"two\nlines",1.5, Tea ',
    "004,,1234567890,",
    "500,new,20,Tea",
]
EDGE_CASE_USER_RECORDS = [
    "ID,username,name,sex,address,mail,birthdate",
    "1,too,few",
    '1,one," Ann ",F,"1 Road, ""Top""\nTown\\",a@mail.example,1990-01-31',
    '2,,"",f,,,1990-02-30',
    "900,new,New,U,Lane,n@mail.example,2001-1-1",
]


def edge_case_tables():
    """Generate deterministic rows for each table, keyed by table name."""
    rng = random.Random(11)
    return {
        "access_log": _with_duplicates(rng, _access_log(rng)),
        "action_log": _with_duplicates(rng, _action_log(rng)),
        "ratings": _with_duplicates(rng, _ratings(rng)),
        "rating_lines": _with_duplicates(rng, _rating_lines(rng)),
        "shop_users": _users(rng),
        "shop_items": _items(rng),
        "user_records": _records(rng, EDGE_CASE_USER_RECORDS * 2),
        "item_records": _records(
            rng,
            EDGE_CASE_ITEM_RECORDS
            + [
                f"{rng.randint(1, 8)},cup,{rng.choice(['', 10, 20])},Tea"
                for _ in range(50)
            ],
        ),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_file_date_and_time(rng):
    """Return a random file date and an event time on that day or up to four days earlier."""
    file_date = rng.choice(DAYS)
    offset = timedelta(rng.choice([0] * 6 + [-1, -2, -4]), rng.choice(SECONDS))
    return file_date, datetime(file_date.year, file_date.month, file_date.day) + offset


def _random_user(rng):
    return BOT_USER_ID if rng.random() < 1 / 3 else rng.choice(USERS)


def _access_log(rng):
    rows = [(rng.choice(DAYS), line) for line in EDGE_CASE_LINES * 2]
    for _ in range(500):
        file_date, event_time = _random_file_date_and_time(rng)
        action = rng.choice(
            ["View", "View", "Buy", "Buy", "AddtoCart", "ItemSearch", "buy"]
        )
        request = f"{action}?item_id={rng.choice([1, 1, 2**41, *range(1, 21)])}&quantity={rng.randint(0, 3)}"
        request = rng.choice(
            [request] * 4
            + [f"search?q={rng.choice(['Tea', 'tea', 'tea+pot', 'Tea Pot'])}"]
        )
        extra_fields = (
            rng.choice(["+0000", "+0000", "+0900"]),
            rng.choice([200, 301, 404, 500, 500]),
            rng.choice("ab"),
        )
        rows.append(
            (
                file_date,
                make_log_line(
                    _random_user(rng),
                    request,
                    rng.randint(0, 7),
                    event_time,
                    *extra_fields,
                ),
            )
        )
    for item in EVEN_ITEMS:
        for user in rng.sample(USERS, rng.randint(1, 25)):
            file_date, event_time = _random_file_date_and_time(rng)
            rows.append(
                (file_date, make_log_line(user, f"View?item_id={item}", 3, event_time))
            )
    start = datetime(2024, 3, 10, 5, 0, 45)
    rows += [
        (
            start.date(),
            make_log_line(9, "Login", 1, start + timedelta(seconds=4 * step)),
        )
        for step in range(17)
    ]
    return rows


def _action_log(rng):
    rows = [
        (None, "Action", "Access_path", "timestamp", None, None, DAYS[0]),
        (*[None] * 6, DAYS[0]),
    ]
    for _ in range(1200):
        file_date, event_time = _random_file_date_and_time(rng)
        rows.append(
            (
                rng.choice([_random_user(rng)] * 30 + [None, -1]),
                rng.choice(
                    ["View", "AddtoCart", "Buy", "ItemSearch"] * 6
                    + [None, "", "buy", "Buy "]
                ),
                rng.choice(["direct", "portal", "etc"] * 5 + EDGE_CASE_TEXTS),
                rng.choice([format_log_time(event_time)] * 80 + EDGE_CASE_TIMES),
                rng.choice([1, 2, 3, 4, None, -1, 0]),
                rng.choice([1, 2, 3] * 6 + ITEMS + [None]),
                file_date,
            )
        )
    return rows


def _ratings(rng):
    user_item_pairs = [
        (rng.choice(USERS + [None]), rng.choice(ITEMS + [99, None])) for _ in range(350)
    ]
    user_item_pairs += [
        (BOT_USER_ID, item) for item in ITEMS for _ in range(rng.randint(1, 9))
    ]
    user_item_pairs += [
        (user, item)
        for user in (50, 51, 52, 53)
        for item in range(max(1, user - 50), 13)
    ]
    dates = [
        None,
        date(2023, 5, 1),
        date(2024, 1, 31),
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 3, 18),
    ]
    ratings = [1, 2, 3, 4, 4, 5, 5, 5, None, 0, 6]
    return [
        (*pair, rng.choice(ratings), rng.choice(dates)) for pair in user_item_pairs
    ] + [(None,) * 4]


def _rating_lines(rng):
    dates = ["2023-05-01", "2024-01-31", "2024-04-01", "2024-04-06", "soon"]
    lines = [
        f"{_random_user(rng)}\t{rng.randint(1, 40)}\t{rng.randint(1, 5)}\t{rng.choice(dates)}"
        for _ in range(150)
    ]
    return [
        (date(2024, 4, rng.choice([1, 2, 6])), line)
        for line in lines + EDGE_CASE_RATING_LINES
    ]


def _users(rng):
    birthdates = [
        None,
        date(1900, 1, 1),
        date(1994, 4, 1),
        date(1994, 4, 2),
        date(2024, 4, 1),
        date(2024, 4, 2),
    ]
    return [
        (
            user,
            *rng.choices(EDGE_CASE_TEXTS, k=2),
            rng.choice(["M", "F", "f", None]),
            *rng.choices(EDGE_CASE_TEXTS, k=2),
            birthdate,
        )
        for user, birthdate in zip(USERS[:-5] + [800], birthdates * 10)
    ]


def _items(rng):
    prices = [None, -10, 0, 10, 10, 20, 2500, 3500, 2**31 - 1]
    categories = ["Tea", "Tea", "tea ", "Two\nlines", "", None]
    return [
        (item, rng.choice(EDGE_CASE_TEXTS), rng.choice(prices), rng.choice(categories))
        for item in ITEMS
        if item % 9
    ]


def _records(rng, texts):
    return [
        (record_id, rng.choice(DAYS[::2]), text)
        for record_id, text in enumerate(rng.sample(texts, len(texts)))
    ]

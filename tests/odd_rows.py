"""Edge-case rows for every input table. All data, including the malformed files, is synthetic."""

import math
from datetime import UTC, date, datetime

from textsignal.sources.headline_files import HEADLINE_FORMAT
from textsignal.sources.post_files import POST_FORMAT

HEADLINE_HEADER = ",".join(HEADLINE_FORMAT.header)
POST_HEADER = "¥".join(POST_FORMAT.header)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def at(iso_string):
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def make_headline_line(*fields):
    """Build a headline CSV line, padded with empty fields to match the header."""
    return ",".join([*fields, *[""] * (len(HEADLINE_FORMAT.header) - len(fields))])


def make_post(row_idx, post_id, title=None, comment=None, time="2022-05-04", sp500=1.0):
    """Build a row for the posts table."""
    return (
        row_idx,
        post_id,
        title,
        comment,
        at(time) if time else None,
        None,
        sp500,
        None,
    )


NOON = at("2022-05-04 12:00")

EDGE_CASE_ROWS = {
    "posts": [
        # A single token that spans comments with widely separated row indices.
        make_post(-(2**62), "late", comment="one fu", sp500=9.5),
        make_post(-5, "late", comment="s", sp500=9.5),
        make_post(2**21, "late", comment="...", sp500=9.5),
        make_post(2**41, "late", comment="ed Rally!", sp500=9.5),
        make_post(
            2**41 + 1,
            "late",
            comment="fused under_score `tick`",
            time="2022-05-05",
            sp500=9.5,
        ),
        make_post(2**62, "late", title="xS&p500x and sp500", time=None, sp500=None),
        make_post(900_001, "late", comment="not a number", sp500=math.nan),
        make_post(900_002, "late", comment="infinite", sp500=-math.inf),
        make_post(
            900_003, "late", comment="minus zero ", time="2023-03-01", sp500=-0.0
        ),
        make_post(900_004, "late", comment="plus zero", time="2023-03-01", sp500=0.0),
        make_post(900_005, "late", comment="", time="2023-03-02"),
        make_post(900_006, "late", comment="the of", time="2023-03-03"),
        make_post(
            900_007,
            "late",
            comment="gain before the epoch",
            time="1969-12-31 23:59:59.5",
        ),
        make_post(900_008, "late", comment="timeless", time=None),
        make_post(900_009, None, title="SP500 without a thread", comment="orphan"),
        make_post(
            900_010,
            "",
            title="ÉTÉ (a+b) €",
            comment="gain.gain!gain\ngain gain gain gain",
        ),
        make_post(900_011, "", comment="long after the last price", time="2031-01-01"),
        # Test-split days where a comment with no tokens is the only one or has the smallest label.
        make_post(900_012, "late", comment="?", time="2023-03-10"),
        make_post(900_013, "late", comment="", time="2023-03-11", sp500=-1.0),
        make_post(900_014, "late", comment="the", time="2023-03-11"),
        *(
            make_post(901_000 + i, "late", comment="…", time="2023-03-04")
            for i in range(120)
        ),
    ],
    "daily_headlines": [
        ("ONLYB", "2015-10-01", 1, "b'b'", "...", ""),
        ("BADDATES", "2015-02-29", 1, "market"),
        ("BADDATES", "2015-9-17", 1, "market"),
        ("BADDATES", " 2015-09-17", 1, "market"),
        ("TIES", "1969-07-20", 1, "market"),
        ("TIES", "2009-01-05", 0, "market"),
        ("TIES", "2015-09-16T23:59", 2, "stock"),
        ("TIES", "2015-09-17", -1, "price"),
        ("TIES", "2015-09-18", None, "market"),
        ("TIES", "2031-01-01", 1, None, "market"),
        ("TIES", "2031-01-01", 0, "unheardof"),
        ("TIES", "2031-01-02", 0, "b"),
        ("TIES", "2031-01-02", 1, "the", "bb"),
    ],
    "headline_files": [
        (
            "_odd name/50%+é&x=1.csv.gz",
            "A/B &c=",
            NOON,
            f"{HEADLINE_HEADER}\n" + make_headline_line("2015-10-01", "1", "named"),
        ),
        ("header only", "ODD", NOON, HEADLINE_HEADER),
        (
            "长" * 100,
            "S" * 300,
            NOON,
            f"{HEADLINE_HEADER}\n"
            + make_headline_line("2015-10-01", "1", "a\uffffb", "second"),
        ),
        ("blank", "ODD", NOON, f"{BYTE_ORDER_MARK}\r\n\n"),
        (
            ".hidden",
            "",
            NOON,
            "\r\n".join(
                [
                    BYTE_ORDER_MARK,
                    HEADLINE_HEADER,
                    HEADLINE_HEADER,
                    make_headline_line(
                        '"2015-10-02 later"',
                        '"0"',
                        '""',
                        '""""',
                        '" a, ""b"" \\"',
                        " \\ ",
                        "#",
                    ),
                    make_headline_line("2015-10-03", "", 'stray " quote'),
                    make_headline_line("2015-10-03", "", '"closed" early'),
                    make_headline_line("2015-10-03", " 1"),
                    make_headline_line("2015-10-04", "", "null", "\\N", "a\rb"),
                    " ",
                ]
            ),
        ),
    ],
    "post_files": [
        (
            "_odd name/50%.gz",
            NOON,
            "\r\n".join(
                [
                    f"{BYTE_ORDER_MARK}\n{POST_HEADER}",
                    '-7¥t¥"SP500 ¥ ""x"""¥"one\r\n\r\ntwo\n"¥2022-05-04 23:59:59¥¥-.5¥1e-3',
                    '7¥t¥"a\nb"¥"b tie\nd"¥2022-05-04 00:00:00¥""¥-.5¥',
                    "7¥t¥¥A tie¥2022-05-04 00:00:00¥¥-.5¥",
                    "9223372036854775808¥t¥¥too large¥¥¥¥",
                    "¥t¥¥no index¥¥¥¥",
                    '12¥t¥¥a 5" screen¥¥¥1.5¥',
                    '13¥t¥"a\uffffb"¥c\uffffd ""¥¥¥1.5¥',
                    '14¥t¥¥"closed" early"¥¥¥¥',
                    "8¥t¥¥no such time¥2022-05-04 24:00:00¥¥¥",
                    "9¥t¥¥not finite¥¥¥NaN¥1e999",
                    POST_HEADER,
                    '10¥t¥¥"never closed¥¥¥¥',
                    "11¥t¥¥swallowed¥¥¥¥",
                ]
            ),
        ),
        ("header only", NOON, POST_HEADER),
        ("长" * 100, NOON, f"{POST_HEADER}\n15¥t¥¥long name¥¥¥¥"),
    ],
    "forum_threads": [
        ("edited", "b", "SP500", 0, at("2022-01-01")),
        ("edited", "b", None, 0, at("2022-01-02")),
    ],
    "forum_comments": [
        ("edited", "nowhere", None, None, -1, at("2022-01-02")),
        ("edited", "nowhere", "first version", 3, -1, at("2022-01-01")),
        ("wordless", "edited", "?!", 0, 1_651_665_600, NOON),
    ],
    "microblog_posts": [
        (1, 1, "answers itself", NOON),
        (2, 3, "loop", NOON),
        (3, 2, "loop SP500", NOON),
        (4, 3, "into the loop", NOON),
        (2**63 - 1, None, "sp500", NOON),
        (2**63 - 2, 2**63 - 1, None, at("2024-01-01")),
        (-5, 2**63 - 2, "Gain", NOON),
    ],
    "stock_prices": [
        ("ODD", date(2022, 5, 2), 10.0, at("2022-05-02")),
        ("ODD", date(2022, 5, 2), math.inf, at("2022-06-01")),
        ("ODD", date(2022, 5, 3), math.nan, at("2022-05-03")),
        ("ODD", date(2022, 5, 4), 11.0, at("2013-01-01")),
        ("ODD", date(2022, 5, 4), 10.0, at("2023-01-01")),
        ("SINGLE", date(2022, 5, 4), 1.0, NOON),
        ("UNPRICED", date(2022, 5, 4), 0.0, NOON),
    ],
    "stock_keywords": [
        ("ODD", "€"),
        ("ODD", "été (A+B)"),
        ("SINGLE", "("),
        ("UNPRICED", "a+b) € and beyond the end"),
        ("UNPRICED", ".*"),
    ],
    "sentiment_lexicon": [("MARKET", 1), ("market", -1), (" padded", 1), ("stock", 0)],
    "stop_words": [("WHEAT",), ("",), ("it's a trap'); --",)],
}

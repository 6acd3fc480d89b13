"""Small tables covering the data quality issues that the jobs must handle.

All data is synthetic, including the deliberately malformed JSON lines.
"""

import json
import random
from datetime import datetime

from starsift.sources.schemas import BUSINESS, CHECKIN, REVIEW, USER

_random = random.Random(7)

EDGE_CASE_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    " 2024-05-05 ",
    "2023-06-01",
    "2023-05-31 23:59:59",
    "2023-06-30 23:59:59",
    "2023-07-01 00:00:00",
    "2025-01-01 12:00:00",
    "1500-03-01 01:02:03",
    "2024-02-30 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01T10:00:00",
    "2024-1-1",
    "0000-00-00 00:00:00",
    "n/a",
    "",
]
EDGE_CASE_TEXTS = [
    "",
    "!!!",
    '"Great" food!',
    "Great café, I've loved it",
    "good_food\tNOT bad\n2019",
    "Привет 👍",
    "THE the The",
    None,
]


def _random_timestamp() -> str:
    if _random.random() < 0.15:
        return _random.choice(EDGE_CASE_TIMESTAMPS)
    year, month = _random.choice(
        [(2023, m) for m in range(3, 13)] + [(2024, 1), (2024, 6)]
    )
    return f"{year}-{month:02d}-{_random.randint(1, 28):02d} {_random.randint(0, 23):02d}:15:00"


def _random_checkin_history(num_checkins: int) -> str:
    return ", ".join(_random_timestamp() for _ in range(num_checkins))


def _random_review(index: int) -> tuple:
    stars = _random.choice([5.0] * 9 + [4.0] * 5 + [3.5, 3.0, 2.0, 1.0, 0.0, None])
    sentiment_words = (
        ["tasty", "lovely", "superb"]
        if (stars or 0) > 3
        else ["awful", "bland", "rude"]
    )
    text = " ".join(
        _random.choices([*sentiment_words, "the", "with", "meal", "Soup", "table"], k=5)
    )
    return (
        _random.choice([f"r{index}"] * 30 + ["r1", "r2", None]),
        _random.choice(
            [f"u{_random.randint(1, 30)}"] * 20 + [f"once{index}", "", None]
        ),
        _random.choice(
            ["hot"] * 9 + ["b1", "b2", "b3", "unlisted"] * 4 + ["b4", "", None]
        ),
        stars,
        _random.choice([_random_timestamp()] * 30 + [None]),
        _random.choice([text] * 30 + EDGE_CASE_TEXTS),
    )


BUSINESSES = [
    *[("hot", "Hub", "Aston", 4.5, 900, 1)] * 4,
    ("hot", "Hub", "Brill", 4.0, 850, 1),
    ("b1", 'The "B", Bar\\', "Aston", 4.5, 30, 0),
    ("b2", " two\r\nlines ", "aston ", 2.0, 10, 1),
    ("b3", "", "", 3.0, None, 1),
    ("b4", "Dock", None, None, 5, 2),
    ("b5", "null", "NA", 5.5, 3, None),
    ("b6", None, "Évry", None, None, 1),
    ("b7", "Wave", "Ｚone", 1.0, 7, 1),
    ("b8", "Smile", "😀 City", 1.0, 7, 1),
    ("", "Blank", "Brill", 3.5, 1, 1),
    *[(None, "Nameless", "Aston", 1.0, 2, 1)] * 3,
    (None, None, None, None, None, None),
]

CHECKINS = [
    *[("hot", _random_checkin_history(200))] * 3,
    ("hot", _random_checkin_history(20)),
    ("b1", _random_checkin_history(40) + ","),
    ("b2", "2024-01-01 10:00:00,,2024-01-02 11:00:00, "),
    ("b3", None),
    ("b4", ""),
    ("b5", ","),
    ("b6", "n/a"),
    ("unlisted", _random_checkin_history(30)),
    ("", _random_checkin_history(3)),
    *[(None, _random_checkin_history(9))] * 3,
]

REVIEWS = [_random_review(index) for index in range(900)]
REVIEWS += REVIEWS[:15] + [(None,) * 6] * 2

USER_PROFILES = [
    (
        f"u{index}",
        _random.choice([1, 1, 2, 3, 8, 40]),
        _random.randint(100, 500) / 100,
        f"{_random.randint(2008, 2024)}-03-04 05:06:07",
        _random.choice(
            ["None", "u1", f"u{index + 1}, u1, nobody", f"u{index - 1},,u{index},"]
        ),
    )
    for index in range(1, 26)
]
USER_PROFILES += [
    *USER_PROFILES[:1] * 3,
    ("u2", 500, 3.0, "2006-01-01", ""),
    ("u26", 1, 0.5, " 2026-01-01 ", ","),
    ("u27", None, 3.0, "2010-01-01", "u26"),
    ("u28", 1, 3.0, "yesterday", None),
    (None, 1, 3.0, "2010-01-01", "u28"),
]


def _record(entity, *values) -> tuple[str, str]:
    return entity.name, json.dumps(dict(zip(entity.columns, values, strict=False)))


_LINES = [
    _record(BUSINESS, "hot", "Hub", "Corby", 4.0, 950, 1),
    _record(BUSINESS, "hot", "Hub", "Derby", 3.5, 960, 1),
    _record(BUSINESS, "b5", "Moved", None, 5, 4, 0),
    _record(BUSINESS, "new", "Nouveau café", "Évry"),
    _record(BUSINESS, None, "No id"),
    _record(BUSINESS, "b1", "Typed wrong", "Aston", "4.5"),
    _record(BUSINESS, "b2", "Typed wrong", "Aston", 4.5, 30.0),
    _record(CHECKIN, "hot", CHECKINS[0][1][:100] + ", 2024-07-02 09:00:00"),
    _record(CHECKIN, "new", "2024-07-03, 2024-07-03 00:00:00, soon"),
    _record(CHECKIN, "b2", "2024-07-04 11:00:00"),
    _record(CHECKIN, "b1"),
    _record(REVIEW, "r1", "u1", "b1", 1, "2024-07-01 08:00:00", "awful bland soup"),
    _record(REVIEW, "r1", "u1", "b1", 2.0, "2024-07-02 08:00:00", "rude"),
    _record(REVIEW, "r2", "u2", "hot", 5.0, "later", "lovely superb meal"),
    _record(REVIEW, "fresh", "newcomer", "hot", 4.0, "2024-07-05", ""),
    _record(REVIEW, None, "u3", "nowhere", None, None, "tasty"),
    _record(USER, "u1", 99, 4.2, "2012-01-01", "u2, u3"),
    _record(USER, "u3", 5, 4.0, "2015-01-01", "None"),
    _record(USER, "u3", 6),
    _record(USER, "u4", 7),
    _record(USER, "newcomer", 1, 4, "2024-07-01", ""),
    (
        "review",
        '{"review_id": 1, "review_id": "r3", "votes": {"fun": 1, "fun": 2}, "tags": []}',
    ),
    ("review", '{"Review_ID": true, "st\\u0061rs": 3e0}'),
    ("review", "{}"),
    ("review", '{"review_id": "r4"} {"review_id": "r5"}'),
    ("review", '{"review_id": "r6", "te'),
    ("user", "[]"),
    ("user", " \t"),
    ("business", "null"),
    ("checkin", None),
    ("tip", '{"text": "no such entity"}'),
]
_TIMESTAMPED_LINES = [
    (datetime(2024, 7, _random.randint(1, 3), _random.randint(0, 1)), *line)
    for line in _LINES
]
_TIMESTAMPED_LINES += _TIMESTAMPED_LINES[::2]
_random.shuffle(_TIMESTAMPED_LINES)
DELIVERY_LINES = [
    (line_number, entity, f"{entity}.json", exported_at, line)
    for line_number, (exported_at, entity, line) in enumerate(
        _TIMESTAMPED_LINES, start=1
    )
]

TABLES = {
    "businesses": BUSINESSES,
    "checkins": CHECKINS,
    "reviews": REVIEWS,
    "user_profiles": USER_PROFILES,
    "delivery_lines": DELIVERY_LINES,
    "stop_words": [("the",), ("with",), ("i",), ("it",), ("not",), ("i've",)],
}

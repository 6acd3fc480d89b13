"""All rule lists and URLs in this module are synthetic test data."""

import random
from datetime import date, datetime, time, timedelta

from starsift.llm.url_filter import ACTIONS, apply_url_rules, validity_intervals
from tests.support import assert_same_rows

ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, dated date, expires date"
)
CAPTURE_SCHEMA = (
    "page_id long, url string, fetched_at timestamp_ntz, pattern string, capture string"
)


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def make_captures(frame, rows):
    fetch_times = {
        n: datetime.combine(day(n), time(23, 59)) for _, _, n in rows if n is not None
    }
    return frame(
        [(page_id, url, fetch_times.get(n), "x", "y") for page_id, url, n in rows],
        CAPTURE_SCHEMA,
    )


def test_converts_entries_to_validity_intervals(frame):
    entries = [
        ("spam", "HTTP://A.example/", "block", day(0), None),
        ("spam", "a.example", "block", day(0), None),
        ("spam", "a.example", "remove", day(5), None),
        ("spam", "a.example", "remove", day(9), None),
        ("spam", "a.example", "block", day(9), day(12)),
        (None, "a.example//Ads/", "allow", day(3), None),
        ("spam", "expired.example", "block", day(3), day(3)),
        ("spam", None, "block", day(0), None),
        ("spam", "/no/host", "block", day(0), None),
        ("spam", "b.example", None, day(0), None),
        ("spam", "b.example", "block", None, None),
    ]
    expected = [
        ("spam", "a.example", "block", day(0), day(5)),
        ("spam", "a.example", "block", day(9), day(12)),
        (None, "a.example/Ads", "allow", day(3), None),
    ]
    assert_same_rows(validity_intervals(frame(entries, ENTRY_SCHEMA)), expected)


def test_most_specific_active_rule_takes_precedence(frame):
    entries = [
        ("spam", "a.example", "block", day(10), day(20)),
        ("trusted", "a.example/docs", "allow", day(15), None),
        ("trusted", "[::1]", "block", day(0), None),
    ]
    cases = [
        (1, "https://a.example", 9, False),
        (2, "https://sam@WWW.A.example.:8080/x?q=/docs", 10, True),
        (3, "a.example/docs/deep#top", 14, True),
        (4, "a.example/docs/deep#top", 15, False),
        (5, "//a.example/docsx" + "/long" * 20_000, 19, True),
        (6, "https://a.example", 20, False),
        (7, "https://nota.example/a.example", 12, False),
        (8, "http://[::1]:80/", 12, True),
        (9, None, 12, False),
        (10, "", 12, False),
        (11, "a.example", None, False),
        (None, "a.example", 12, True),
        (None, "a.example", 12, True),
    ]
    result = apply_url_rules(
        make_captures(frame, [case[:3] for case in cases]), frame(entries, ENTRY_SCHEMA)
    )
    assert_same_rows(
        result.select("page_id", "blocked"), [(case[0], case[3]) for case in cases]
    )


def test_skewed_host_matches_reference_implementation(frame, at_scale):
    rng = random.Random(0)
    patterns = [
        "b.a.example/x",
        "b.a.example",
        "a.example/x/y",
        "a.example/x",
        "a.example",
    ]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            day(n),
            day(n + 9),
        )
        for n in rng.choices(range(60), k=50)
    ]
    hosts = ["c.b.a.example"] * 3 + ["a.example", "other.example"]
    paths = ["", "/x", "/x/y/z"]
    rows = [
        (n, rng.choice(hosts) + rng.choice(paths), rng.randrange(70))
        for n in range(150)
    ]

    def replay_rules(url, as_of):
        for pattern in (
            pattern for pattern in patterns if f".{pattern}/" in f".{url}/"
        ):
            latest_actions = {}
            for entry in sorted(
                entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
            ):
                if entry[1] == pattern and entry[3] <= as_of:
                    latest_actions[entry[0]] = (
                        entry[2] if as_of < entry[4] else "remove"
                    )
            if active_actions := set(latest_actions.values()) - {"remove"}:
                return "block" in active_actions, pattern
        return False, None

    result = apply_url_rules(make_captures(frame, rows), frame(entries, ENTRY_SCHEMA))
    expected = [(page_id, *replay_rules(url, day(n))) for page_id, url, n in rows]
    assert_same_rows(result.select("page_id", "blocked", "pattern"), expected)


def test_empty_tables(frame):
    unmatched_df = apply_url_rules(
        make_captures(frame, [(1, "a.example", 0)]), frame([], ENTRY_SCHEMA)
    )
    assert_same_rows(unmatched_df.select("page_id", "blocked"), [(1, False)])
    assert apply_url_rules(make_captures(frame, []), frame([], ENTRY_SCHEMA)).isEmpty()

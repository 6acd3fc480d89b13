"""Test column expressions against pure Python references on generated and hand-picked inputs."""

import calendar
import re
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.functions import text
from starsift.functions.lists import field_count
from starsift.functions.ratings import polarity, sentiment_label
from starsift.functions.times import is_on_or_after, parse_time, get_lookback_start
from starsift.functions.vectors import l2_normalize, dot
from tests.support import rows_of

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def texts(alphabet):
    return st.lists(st.text(alphabet, max_size=14), min_size=40, max_size=60)


def evaluate(frame, values, expression, data_type="string"):
    result_df = frame([(value,) for value in values], f"value {data_type}").select(
        expression
    )
    return [result for (result,) in rows_of(result_df)]


def strip_trailing_empties(parts):
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_parse_time_accepts_only_valid_times_in_supported_formats(frame):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "  2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
        "2023-02-29": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 10:00:60": None,
        "2024-01-01 10:00": None,
        "2024-01-01T10:00:00": None,
        "2024-01-01 10:00:00.5": None,
        "2024-01-01\n": None,
        "\t2024-01-01": None,
        "0000-01-01": None,
        "٢٠٢٤-01-01": None,
        "2024": None,
        "": None,
        None: None,
    }
    assert evaluate(frame, expected, parse_time(F.col("value"))) == list(
        expected.values()
    )


def test_recency_filter_allows_leading_spaces_and_rejects_invalid_dates(frame):
    values = [
        "2023-06-01",
        " 2023-06-01 00:00:00",
        "2023-05-31 23:59:59",
        " 2011-01-01",
        "soon",
    ]
    is_recent = is_on_or_after(F.col("value"), date(2023, 6, 1))
    assert evaluate(frame, values, is_recent) == [True, True, False, False, False]


@pytest.mark.parametrize("months", [1, 12, 13])
def test_lookback_start_is_earliest_date_within_window(months):
    def add_months(day):
        year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
        return date(
            year,
            month_index + 1,
            min(day.day, calendar.monthrange(year, month_index + 1)[1]),
        )

    for offset in range(800):
        as_of = date(2019, 1, 1) + timedelta(days=offset)
        start = get_lookback_start(as_of, months)
        assert add_months(start - timedelta(days=1)) <= as_of < add_months(start)


@few_examples
@given(values=texts("a, é"))
def test_field_count_ignores_only_trailing_empty_fields(frame, values):
    expected = [len(strip_trailing_empties(v.split(","))) if v else 1 for v in values]
    assert evaluate(frame, values, field_count(F.col("value"))) == expected


def test_field_count_can_treat_placeholders_as_empty(frame):
    count = field_count(F.col("value"), empty_markers=["None", ""])
    assert evaluate(frame, ["None", "", "None, u1", None], count) == [0, 0, 2, None]


@few_examples
@given(values=texts("aB3_ '!é\n"))
def test_words_match_regex_split_on_non_word_characters(frame, values):
    split_values = [re.split(r"\W+", value, flags=re.ASCII) for value in values]
    expected = [
        strip_trailing_empties(parts) if len(parts) > 1 else parts
        for parts in split_values
    ]
    assert (
        evaluate(frame, values, text.words(F.col("value"), empty_word=True)) == expected
    )
    non_empty_words = [[word for word in parts if word] for parts in expected]
    assert evaluate(frame, values, text.words(F.col("value"))) == non_empty_words


@few_examples
@given(values=texts("abcdXYZ12_ éKİ"))
def test_tokens_are_lowercase_ascii_alphanumerics_with_min_length(frame, values):
    expected = [re.findall("[a-z0-9]{4,}", value.lower()) for value in values]
    assert evaluate(frame, values, text.tokens(F.col("value"))) == expected


def test_three_star_rating_is_labeled_negative(frame):
    stars = [3.0, 3.5, None]
    assert evaluate(frame, stars, sentiment_label("value"), "double") == [
        0.0,
        1.0,
        None,
    ]
    assert evaluate(frame, stars, polarity("value"), "double") == [
        "negative",
        "positive",
        None,
    ]


def test_vector_arithmetic(frame):
    vectors = [[3.0, 4.0], [0.0, 0.0]]
    assert evaluate(frame, vectors, dot("value", "value"), "array<double>") == [
        25.0,
        0.0,
    ]
    assert evaluate(frame, vectors, l2_normalize("value"), "array<double>") == [
        [0.6, 0.8],
        [0.0, 0.0],
    ]

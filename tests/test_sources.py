"""Tests for readers, writers and versioned tables. All corrupt records here are synthetic."""

import csv
import json
import random
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starsift.sources import deliveries, filesystem, scratch
from starsift.sources.csv_files import read_csv, write_csv
from starsift.sources.dumps import MissingFieldsError, load_dump, require_fields
from starsift.sources.schemas import BUSINESS, DELIVERY_LINES, USER
from starsift.sources.tables import read_stop_words
from starsift.sources.versioned import VersionedTable
from tests.support import assert_same_rows, rows_of, measure_io_rows

EDGE_CASE_STRINGS = [
    *[
        "a\rb",
        "a\r\nb",
        "\n",
        " a ",
        '"',
        '""',
        "\\",
        'a\\"b',
        ",",
        "NA",
        "null",
        "\\N",
        "#x",
    ],
    *["a\0b", "﻿a", "\t", " ", "é😀", "text", "", None],
]

LINES_BY_STATUS = {
    "accepted": [
        "{}",
        " {}\r\n",
        '{"name": 1, "name": "last counts"}',
        '{"stars": 5, "is_open": -0, "Name": 3}',
        '{"stars": 1E400}',
        '{"is_open": 9223372036854775807}',
        '{"extra": {"a": 1, "a": [null]}}',
        '{"name": "' + 'long \\" ' * 50_000 + '"}',
    ],
    "wrong_type": [
        '{"name": "first", "name": 1}',
        '{"name": true}',
        '{"name": {"a": "b"}}',
        '{"stars": "5"}',
        '{"stars": "NaN"}',
        '{"stars": ""}',
        '{"stars": [5]}',
        '{"is_open": 1.0}',
        '{"is_open": 1e0}',
        '{"is_open": 9223372036854775808}',
    ],
    "malformed": [
        *[
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{}]}",
            '{},{"end":1}]}',
            '{}],"x":[1',
            "﻿{}",
        ],
        *[
            "[{}]",
            "[]",
            "null",
            "42",
            '""',
            "{'name': 'a'}",
            '{"stars": NaN}',
            '{"x": 01}',
        ],
        *[
            '{"x": "a\tb"}',
            '{"x": "\\q"}',
            '{"x": 1,}',
            '{"name": "cut',
            '{"stars": "5"',
        ],
    ],
    "blank": [None, "", " \t\r\n\f\v"],
}


def create_business_lines_df(frame, lines):
    rows = [
        (i, "business", "f", datetime(2024, 7, 1), line) for i, line in enumerate(lines)
    ]
    return frame(rows, DELIVERY_LINES.toDDL())


def test_csv_round_trips_edge_case_strings_with_spark_and_stdlib_readers(
    spark, frame, tmp_path
):
    rows = [(value, number, value) for number, value in enumerate(EDGE_CASE_STRINGS)]
    df = frame(rows, "text string, number int, again string")
    path = tmp_path / "table"
    write_csv(df.repartition(3), path)

    assert_same_rows(read_csv(spark, path, df.schema, keep_empty_strings=True), rows)
    empty_as_null_rows = [(a or None, number, b or None) for a, number, b in rows]
    assert_same_rows(read_csv(spark, path, df.schema), empty_as_null_rows)
    records = {}
    for part_file in path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as lines:
            records |= {
                int(record["number"]): record["again"]
                for record in csv.DictReader(lines)
            }
    assert records == {
        number: value or "" for number, value in enumerate(EDGE_CASE_STRINGS)
    }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(df, path)


def test_read_csv_rejects_header_mismatch(spark, frame, tmp_path):
    write_csv(frame([(1, 2)], "a int, b int"), tmp_path / "table")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, tmp_path / "table", "b int, a int").toArrow()


def test_load_dump_ignores_extra_fields_and_applies_field_mapping(spark, tmp_path):
    record = {"user_id": "u", "average_stars": 4, "joined": "2020-01-01", "fans": 3}
    (tmp_path / "users.json").write_text(json.dumps(record))
    users_df = load_dump(
        spark, tmp_path / "users.json", USER, {"member_since": "joined"}
    ).records
    assert users_df.schema == USER.schema
    assert rows_of(users_df) == [("u", None, 4.0, "2020-01-01", None)]


def test_load_dump_reports_corrupt_records_and_missing_fields(spark, tmp_path):
    corrupt_lines = [
        '{"user_id": "cut',
        '{"user_id": "v", "review_count": "many", "friends": "u"}',
    ]
    lines = ['{"user_id": "", "review_count": 1}', '{"Friends": "v"}', *corrupt_lines]
    (tmp_path / "users.json").write_text("\n".join(lines))
    columns = ["user_id", "review_count", "friends"]
    dump = load_dump(spark, tmp_path / "users.json", USER, columns=columns)
    assert_same_rows(dump.records, [("", 1, None), (None, None, None)])
    assert_same_rows(dump.broken, [(line,) for line in corrupt_lines])
    assert (dump.line_count, dump.broken_count, dump.missing_columns()) == (
        4,
        2,
        ["friends"],
    )
    with pytest.raises(MissingFieldsError, match="--field friends"):
        require_fields([dump])


def test_parses_values_over_twenty_million_characters(frame):
    line = F.concat(F.lit('{"name": "'), F.repeat("line", 21_000_000), F.lit('"}'))
    lines_df = (
        create_business_lines_df(frame, ["x"]).repartition(1).withColumn("line", line)
    )
    parsed_df = deliveries.parse_lines(lines_df, BUSINESS).select(
        "status", F.length("name")
    )
    assert rows_of(parsed_df) == [("accepted", 21_000_000)]
    assert rows_of(deliveries.field_types(lines_df)) == [
        ("business", "name", "string", 1, 0, True)
    ]


def test_reads_stop_words_from_file_or_spark_defaults(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("der\ndie\n")
    assert_same_rows(
        read_stop_words(spark, tmp_path / "stop.txt"), [("der",), ("die",)]
    )
    assert ("the",) in rows_of(read_stop_words(spark))


def test_parse_lines_assigns_first_matching_status(frame):
    expected = [
        (line, status) for status, lines in LINES_BY_STATUS.items() for line in lines
    ]
    parsed_df = deliveries.parse_lines(
        create_business_lines_df(frame, [line for line, _ in expected]), BUSINESS
    )
    assert_same_rows(parsed_df.select("line", "status"), expected)


def test_fuzzed_line_statuses_match_python_json_parser(frame):
    def get_expected_status(line):
        try:
            record = json.loads(line, parse_constant=int)
        except ValueError:
            return "malformed"
        if not isinstance(record, dict):
            return "malformed"
        types = {"name": (str,), "stars": (int, float), "is_open": (int,)}
        type_checks = (
            type(record.get(name)) in (*allowed, type(None))
            for name, allowed in types.items()
        )
        return "accepted" if all(type_checks) else "wrong_type"

    rng, lines = random.Random(4), []
    valid_line = '{"name": "a\\"\\\\\\u00e9", "x": [{"name": 1}, null], "stars": -4.5e1, "is_open": 10}'
    for _ in range(5000):
        line = valid_line
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(line) + 1)
            token = rng.choice(
                ["", "", *'"\\{}[],:.e1- ', "null", '"stars":', '"name":2,']
            )
            line = line[:offset] + token + line[offset + rng.randint(0, 2) :]
        lines.append(line)
    expected = [(line, get_expected_status(line)) for line in lines]
    assert len({status for _, status in expected}) == 3
    parsed_df = deliveries.parse_lines(create_business_lines_df(frame, lines), BUSINESS)
    assert_same_rows(parsed_df.select("line", "status"), expected)


def test_accepted_values_are_decoded_exactly(frame):
    records = [
        (text, text, None, 0.1 + n, -(2**63) + n, n)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    lines = [
        json.dumps(
            dict(zip(BUSINESS.columns, record, strict=True)), ensure_ascii=ensure_ascii
        )
        for ensure_ascii in (True, False)
        for record in records
    ]
    parsed_df = deliveries.parse_lines(create_business_lines_df(frame, lines), BUSINESS)
    assert_same_rows(
        deliveries.accepted(parsed_df).select(*BUSINESS.columns), records * 2
    )


def test_failed_write_preserves_previous_version(spark, frame, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(frame([(1,)], "id long"))
    failing_df = spark.range(9).filter(
        F.assert_true(F.col("id") < 8, "stopped midway").isNull()
    )
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(failing_df)
    assert rows_of(table.read()) == [(1,)]

    previous_df = table.read()
    table.replace(frame([(2,)], "id long"))
    assert (rows_of(previous_df), rows_of(table.read())) == ([(1,)], [(2,)])
    assert table.location(*table.manifest(1)["folders"]) in table.superseded()
    assert table.location(*table.manifest(2)["folders"]) not in table.superseded()


def test_versions_increment_and_cannot_be_published_twice(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in range(20):
        assert table.version == version
        table.publish(version + 1, [])
    with pytest.raises(FileExistsError):
        table.publish(20, [])


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, frame, tmp_path
):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    schema = "day date, n int"
    table = VersionedTable(spark, tmp_path, partition_by="day")
    table.replace(frame([(day, 0) for day in days], schema))
    table.replace_partitions(frame([(days[0], 1)], schema), days[:2])
    assert_same_rows(table.read(), [(days[0], 1), (days[2], 0)])
    assert rows_of(table.read(days[1:])) == [(days[2], 0)]


@pytest.mark.parametrize("partition_by", [None, "label"])
def test_append_is_idempotent_across_compactions(spark, frame, tmp_path, partition_by):
    table = VersionedTable(spark, tmp_path, partition_by)
    for batch_id in (0, 1, 1, 2, 2):
        table.append(frame([("a", batch_id)], "label string, n int"), batch_id)
        table.compact(max_folders=2)
    assert_same_rows(table.read(), [("a", 0), ("a", 1), ("a", 2)])
    assert len(table.manifest()["folders"]) == 1


def test_materialize_writes_to_checkpoint_folder(spark):
    (file,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert scratch.get_checkpoint_folder(spark).removeprefix("file:") in file


def test_cleanup_removes_only_paths_owned_by_current_run(spark, tmp_path):
    materialized_df = scratch.materialize(spark.range(1).coalesce(1))
    (file,) = materialized_df.inputFiles()
    scratch.release(materialized_df, materialized_df, spark.range(1))
    assert not filesystem.exists(spark, file)
    with pytest.raises(PermissionError):
        filesystem.remove_owned_temp_path(spark, str(tmp_path))
    assert tmp_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("copies", [0, 2])
@pytest.mark.parametrize("condense", [lambda df: df, lambda df: df.repartition(3)])
def test_load_dump_materializes_and_counts_in_one_pass(
    spark, tmp_path, copies, condense
):
    # Synthetic records; the last line is truncated.
    lines = '{"user_id": "u", "friends": ""}\n{"user_id": null, "friends": "u"}\n{"user_id": "c\n'
    (tmp_path / "users.json").write_text(lines * copies)
    columns = ["user_id", "friends", "member_since"]
    dumps = []

    def load():
        dumps.append(
            load_dump(spark, tmp_path / "users.json", USER, None, columns, condense)
        )

    assert measure_io_rows(spark, load) == (3 * copies, 3 * copies)
    (dump,) = dumps
    assert (dump.line_count, dump.broken_count) == (3 * copies, copies)
    assert dump.present == {"user_id": copies, "friends": 2 * copies, "member_since": 0}
    assert_same_rows(dump.records, [("u", "", None), (None, "u", None)] * copies)

"""Tests for strict parsing and lossless round trips. All malformed lines are synthetic."""

import csv
import json
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from footfall.schemas import BUSINESSES, LONG, STRING, struct
from footfall.sources import delimited, json_lines
from footfall.sources.lines import add_line_numbers, read_lines
from tests.support import read_part_file_lines, collect_sorted_rows, settings

REQUIRED_KEYS_JSON = '"review_id": "r", "business_id": "b"'
EDGE_CASE_TEXTS = [
    "",
    None,
    "NULL",
    '"',
    '""',
    "a\\",
    '\\"',
    " a ",
    "a,b",
    "\r",
    "a\r\nb\n",
    "#",
    "\t",
]
NUMBERED_TEXT_SCHEMA = struct(id=LONG, text=STRING)


def _parse(frame, lines, kind="review"):
    lines_df = frame(list(enumerate(lines)), "line_no int, line string")
    parsed_df = json_lines.parse_json_lines(lines_df, *json_lines.RECORD_KINDS[kind])
    return sorted(parsed_df.collect(), key=lambda row: row.line_no)


def test_line_must_be_exactly_one_valid_json_object(frame):
    valid_line = f"{{{REQUIRED_KEYS_JSON}}}"
    malformed = [
        *(
            "",
            " ",
            "null",
            "7",
            "plain words",
            valid_line[:-1],
            f"[{valid_line}]",
            valid_line.replace('"', "'"),
        ),
        *(
            valid_line + suffix
            for suffix in (valid_line, " x", ",", "]", ",1]", ",1", "}")
        ),
        *(
            f"{{{REQUIRED_KEYS_JSON}{extra}}}"
            for extra in (",", ', "a": NaN', ', "a": 01', ', "a": "\t"')
        ),
    ]
    missing_key = [
        "{}",
        '{"review_id": 1, "business_id": "b"}',
        '{"Review_id": "r", "business_id": "b"}',
    ]
    accepted = [
        valid_line,
        f" \t{valid_line} \r",
        f'{{"review_id": 1, {REQUIRED_KEYS_JSON}}}',
    ]
    reasons = [
        row.reason for row in _parse(frame, [*malformed, *missing_key, *accepted])
    ]
    assert reasons == ["malformed"] * len(malformed) + ["missing_key"] * 3 + [None] * 3


def test_type_mismatch_nulls_only_the_affected_field(frame):
    cases = [
        ("stars", "4", 4.0),
        ("stars", "4.5e0", 4.5),
        ("stars", '"4"', None),
        ("stars", "true", None),
        ("useful", str(2**63 - 1), 2**63 - 1),
        ("useful", str(2**63), None),
        ("useful", "1.0", None),
        ("useful", '1, "useful": 2', 2),
        ("useful", '1, "useful": "two"', None),
        ("user_id", "12", None),
        ("text", '{"a": 1}', None),
        ("text", r'" é😀\n"', " é😀\n"),
        ("date", '"2021-03-14 02:30:00"', datetime(2021, 3, 14, 2, 30)),
        ("date", '"2021-03-14T02:30:00"', None),
        ("date", '"2021-04-31 02:30:00"', None),
        ("date", '"2016-12-31 23:59:60"', None),
    ]
    rows = _parse(
        frame,
        [
            f'{{"{name}": {value}, {REQUIRED_KEYS_JSON}, "cool": 3}}'
            for name, value, _ in cases
        ],
    )
    assert [row[name] for row, (name, _, _) in zip(rows, cases)] == [
        case[2] for case in cases
    ]
    assert {(row.reason, row.cool) for row in rows} == {(None, 3)}


def test_nested_map_values_are_serialized_as_json(frame):
    hours = '{"a": 1, "n": null, "o": {"z": 2.0, "b": [true]}, "a": "last"}'
    (row,) = _parse(
        frame,
        [f'{{"business_id": "b", "attributes": [], "hours": {hours}}}'],
        "business",
    )
    assert row.attributes is None
    assert row.hours == {"a": "last", "n": None, "o": '{"z":2.0,"b":[true]}'}


def test_jsonl_round_trips_and_quarantines_malformed_lines(spark, frame, tmp_path):
    records = [
        {
            "business_id": f"b{n:02d}",
            "name": text,
            "latitude": 0.1 * n,
            "hours": [("k", text)],
        }
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    businesses_df = frame(records, BUSINESSES)
    path = json_lines.write_jsonl(businesses_df, tmp_path, "business.json")
    Path(path, "extra.json").write_text('{"business_id": "cut\n')
    valid_df, rejected_df = json_lines.read_jsonl(spark, path, BUSINESSES)
    assert collect_sorted_rows(valid_df) == collect_sorted_rows(businesses_df)
    assert collect_sorted_rows(rejected_df, "line", "reason") == [
        ('{"business_id": "cut', "malformed")
    ]


def test_csv_round_trips_arbitrary_text(spark, frame, tmp_path):
    alphabet = 'a ,"\\\r\n😀\x00\u2028\ufeff'
    texts = (
        "".join(chars) for n in range(1, 5) for chars in product(alphabet, repeat=n)
    )
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    path = delimited.write_csv(frame(rows, NUMBERED_TEXT_SCHEMA), tmp_path, "texts")
    assert (
        collect_sorted_rows(
            delimited.read_csv(spark, path, NUMBERED_TEXT_SCHEMA, multiline=True)
        )
        == rows
    )


def test_csv_is_readable_by_other_tools(frame, tmp_path):
    df = frame(
        [('say "hi"\n', ["a"], [("k", None)])],
        "t string, a array<string>, m map<string,string>",
    )
    path = Path(delimited.write_csv(df.coalesce(1), tmp_path / "new", "../my: file-1"))
    assert path == tmp_path / "new" / "..my file-1.csv"
    with next(path.glob("part-*")).open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["t", "a", "m"],
            ['say "hi"\n', '["a"]', '{"k":null}'],
        ]


def test_dictionary_round_trips_in_id_order(spark, frame, tmp_path):
    rows = [(2, "tab\there"), (0, "é"), (1, " x")]
    path = delimited.write_dictionary(
        frame(rows, NUMBERED_TEXT_SCHEMA), tmp_path, "ids.tsv", "id", "text"
    )
    assert read_part_file_lines(path)[:2] == ["0\té", "1\t x"]
    assert collect_sorted_rows(
        delimited.read_dictionary(spark, path, "id", "text")
    ) == sorted(rows)


def test_line_numbers_preserve_file_order_across_partitions(spark, tmp_path):
    for name, numbers in {
        "a": range(1, 40),
        "b": range(40, 900),
        "c": range(900, 1000),
    }.items():
        (tmp_path / name).write_text("".join(f"{n}\n" for n in numbers))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        numbered_lines = collect_sorted_rows(
            add_line_numbers(read_lines(spark, tmp_path)), "line_no", "line"
        )
    assert numbered_lines == [(n, str(n)) for n in range(1, 1000)]


@pytest.mark.parametrize(
    "count, shards", [(10, [1, 1, 1, 2, 2, 2, 3, 3, 3, 3]), (2, [3, 3])]
)
def test_remainder_is_assigned_to_last_shard(frame, count, shards):
    records_df = frame(
        [(n * n, json.dumps({"n": n})) for n in range(count)], NUMBERED_TEXT_SCHEMA
    )
    sharded_df = json_lines.assign_shards(records_df, 3, ["id"])
    assert collect_sorted_rows(sharded_df, "position", "shard") == list(
        enumerate(shards)
    )

"""Tests for CSV dialects on synthetic logger files: UTF-16, escapes, comments, no header and timestamp formats."""

from __future__ import annotations

import random
import re
from datetime import datetime

import pytest

from cyclewatch import convert_exports
from tests.support import collect_columns

NAME_PATTERN_OPTIONS = {"name_pattern": r"(\w+)\.csv"}
DUMP_OPTIONS = {
    "sep": "||",
    "escapechar": "\\",
    "comment": "#",
    "header": None,
    "multiLine": True,
    **NAME_PATTERN_OPTIONS,
}
DUMP_COLUMNS = ["datetime", "note", "cycle_counter", "current"]


def test_utf16_dumps_preserve_values_and_order_across_splits(any_layout, tmp_path):
    rng = random.Random(1)
    # In UTF-16, several of these contain the line feed byte (0x0A), two of them next to a zero byte.
    fragments = [
        "\n",
        "\r\n",
        "\n# no comment",
        '"',
        "\\",
        "||",
        "|",
        " ",
        "上",
        "😊",
        "ਊ",
        "Āਕ一",
        "text",
    ]
    notes = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(200)]
    quoted_notes = ('"' + re.sub(r'["\\]', r"\\\g<0>", note) + '"' for note in notes)
    lines = [
        '# 上段 5" roller||"\r\n' * (i % 50 == 0) + f"||{note}||{i}||"
        for i, note in enumerate(quoted_notes)
    ]
    (tmp_path / "in").mkdir()
    for byte_order, ending in (("be", "\r\n"), ("le", "")):
        (tmp_path / "in" / f"{byte_order}.csv").write_bytes(
            f"\N{BOM}{'\r\n'.join(lines)}{ending}".encode(f"utf-16-{byte_order}")
        )
    any_layout.conf.set("spark.sql.files.maxPartitionBytes", 777)
    try:
        result_df = convert_exports(
            any_layout,
            f"{tmp_path}/in",
            str(tmp_path),
            DUMP_COLUMNS,
            encoding="utf-16",
            **DUMP_OPTIONS,
        )
    finally:
        any_layout.conf.unset("spark.sql.files.maxPartitionBytes")
    records = collect_columns(result_df, "file_id", "record_no")
    assert list(records) == [
        "file_id",
        "record_no",
        "datetime",
        "cycle_counter",
        "current",
        "note",
    ]
    assert records["note"] == notes * 2
    assert (records["record_no"], records["cycle_counter"]) == (
        [*range(1, 201)] * 2,
        [*range(200)] * 2,
    )


SAMPLE_TIMESTAMP = datetime(2024, 3, 31, 2, 30, 47, 250_000)

# File name -> (raw timestamp strings, format, whether the format is ambiguous, expected parsed timestamps).
TIMESTAMP_CASES = {
    "standard": (
        ["2024-03-31 02:30:47.25", "2024-02-30 00:00:00"],
        "standard",
        False,
        [SAMPLE_TIMESTAMP, None],
    ),
    "iso": (
        ["2024-03-31 02:30", *[" 2024-03-31T02:30:47.250000999"] * 2],
        "iso",
        False,
        [None, SAMPLE_TIMESTAMP, SAMPLE_TIMESTAMP],
    ),
    "offset": (
        [
            "2024-03-31T04:30:47.25+02:00",
            "2024-03-30 23:00:47.25-0330",
            "2024-03-31T02:30:47.25Z",
        ],
        "offset",
        False,
        [SAMPLE_TIMESTAMP] * 3,
    ),
    "minutes": (
        ["2024-03-31 02:30", "2024-03-31 24:00"],
        "minutes",
        False,
        [datetime(2024, 3, 31, 2, 30), None],
    ),
    "last_decides": (
        [*["01/02/2024 00:00:00"] * 500, "31.3.2024 2:30:47.25"],
        "day_first",
        False,
        [*[datetime(2024, 2, 1)] * 500, SAMPLE_TIMESTAMP],
    ),
    "american": (["03/31/2024 02:30:47.25"], "month_first", False, [SAMPLE_TIMESTAMP]),
    "undecided": (
        ["01/02/2024 00:00:00", ""],
        "month_first",
        True,
        [datetime(2024, 1, 2), None],
    ),
    "year_first": (["2024/3/31 02:30:47.25"], "year_first", False, [SAMPLE_TIMESTAMP]),
    "no_clock": (["unset", "2024"], None, False, [None, None]),
    "only_header": ([], None, False, []),
}


@pytest.fixture
def mixed_folder(tmp_path):
    (tmp_path / "in").mkdir()
    for name, (raw_timestamps, *_) in TIMESTAMP_CASES.items():
        lines = [
            "datetime,cycle_counter,current",
            *(f"{timestamp},1,1" for timestamp in raw_timestamps),
        ]
        (tmp_path / "in" / f"{name}.csv").write_text("\n".join(lines))
    return str(tmp_path / "in")

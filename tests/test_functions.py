import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hirelake.functions import dates, names, text
from hirelake.reports.pay import pay_ranges
from tests.support import table, values

CASES = {
    text.empty_to_null: {"": None, " ": " ", "NA": "NA", None: None},
    text.strip_text: {
        "\n\xa0 Data  Analyst\t\x1f": "Data  Analyst",
        "​x": "​x",
        " ": "",
        None: None,
    },
    text.tidy_text: {" a \n b\x85": "a b", "\t": "", None: None},
    text.fold_text: {"［New］  CAFÉ": "[new] café", "\xa0": None, None: None},
    text.split_lines: {"\na\n": ["", "a", ""], "": [""], None: None},
    text.words: {"C++, Äly_2 𝐀x": ["c", "äly", "2", "𝐀x"], "": [], None: []},
    dates.parse_listing_date: {
        "2023-08-31": datetime(2023, 8, 31),
        "2024-03-31T03:30:00": datetime(2024, 3, 31, 3, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-1-5",
                "2024-01-05\n",
                "2024-01-05T24:00:00",
                "0000-01-01",
                "",
                None,
            ]
        ),
    },
    dates.listing_day: {
        "2024-01-05 or so": date(2024, 1, 5),
        "2024-13-05": None,
        "2024": None,
        None: None,
    },
    names.job_address: {
        "a/b?x#y": "a/b",
        "a/B#y?x": "a/B",
        "?x": None,
        "": None,
        None: None,
    },
    names.folder_name: {"a/b\n/c.csv": "a/b\n", "c.csv": ""},
    names.sequence_from_name: {
        "node7/list010 (2).csv": 10,
        "node7/notes.txt": None,
        f"list{2**63}.csv": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(spark, function):
    input_df = table(spark, "value string", [(value,) for value in CASES[function]])
    assert (
        dict(input_df.select("value", function("value")).collect()) == CASES[function]
    )


def test_whitespace_definition_matches_python(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if code < 0x3100 or chr(code).isspace()
    ]
    input_df = table(spark, "value string", [(character,) for character in characters])
    expected = [character for character in characters if character.isspace()]
    for function in (text.strip_text, text.tidy_text):
        assert values(input_df.filter(function("value") == ""), "value") == expected


def test_join_lines_distinguishes_null_from_empty(spark):
    input_df = table(
        spark, "lines array<string>", [(["a", "", "b"],), ([""],), (None,)]
    )
    assert values(input_df, text.join_lines("lines")) == ["", "a\n\nb", None]


def test_fingerprint_distinguishes_null_positions(spark):
    input_df = table(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None)],
    )
    assert len(set(values(input_df, text.fingerprint("a", "b")))) == 5


def test_timestamp_functions_ignore_session_timezone_dst_gap(spark):
    timestamps = [(datetime(2024, 3, 31, 2, 0, 0, 250), datetime(2024, 3, 31, 3, 30))]
    columns = [
        dates.seconds_between("a", "b"),
        dates.hour_start("b"),
        dates.format_listing_date("b"),
    ]
    assert values(
        table(spark, "a timestamp_ntz, b timestamp_ntz", timestamps),
        *columns,
        dates.week_start("b"),
    ) == [
        (5399.99975, datetime(2024, 3, 31, 3), "2024-03-31 03:30:00", date(2024, 3, 25))
    ]


def test_formats_file_names_with_sequence_number(spark):
    columns = [
        names.format_file_name(pattern, F.lit(11))
        for pattern in (names.RUN_FILE_NAME, names.POSTING_FILE_NAME)
    ]
    assert values(spark.range(1), *columns) == [
        ("postings_list11.csv", "posting11.pkl")
    ]


def test_pay_ranges(spark):
    texts = [
        "Pay: 4,500 - 3500 EUR per month or 1-2 € per year",
        "48\xa0000–72 000 € per year",
        "from 3100 EUR per month, 20-25 € per hour, 1-2 eur per month, 1234567890-5 € per month",
        None,
    ]
    pay_df = pay_ranges(table(spark, "n int, raw_text string", enumerate(texts))).drop(
        "raw_text"
    )
    assert values(pay_df, *pay_df.columns) == [
        (0, 3500, 4500, "month", 4000.0),
        (1, 48000, 72000, "year", 5000.0),
    ]

"""Tests for column expressions against explicit expected values. All values are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from showloom.functions import csv_records, dates, keys, lists, missing, text
from showloom.session import changed_settings
from tests.support import frame

MARKER, TIGHT_MARKER = missing.NAN_MARKERS


@pytest.fixture
def check(spark):
    """Assert that an expression on the ``value`` column maps each input to its expected result."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        input_df = frame(spark, f"value {data_type}", [(value,) for value in cases])
        assert (
            dict(input_df.select("value", expression(F.col("value"))).collect())
            == cases
        )

    return assert_cases


def test_only_nulls_and_exact_markers_are_missing(check):
    cases = {
        None: True,
        MARKER: True,
        TIGHT_MARKER: True,
        f" {MARKER}": False,
        "": False,
    }
    check(lambda _: missing.is_missing("value"), cases)
    check(lambda _: missing.is_missing("value"), {None: True, 0: False}, "int")
    check(
        lambda _: missing.null_if_nan_marker("value"),
        {MARKER: None, "NaN": "NaN", None: None},
    )


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_added_date_is_independent_of_parser_policy_and_ansi_mode(
    spark, check, policy, ansi
):
    valid = {
        "March 4, 2019": date(2019, 3, 4),
        " MAR 04, 2019 ": date(2019, 3, 4),
        "may 31, 2020": date(2020, 5, 31),
        "February 29, 2020": date(2020, 2, 29),
    }
    invalid = [
        "February 29, 2019",
        "Sept 4, 2019",
        "March 4, 2019 x",
        "March 4, 2019\n",
        None,
    ]
    invalid += [
        "2019-03-04",
        "March 004, 2019",
        "March 4, 19",
        "May 4, 0000",
        "May  4, 2019",
        "",
    ]
    settings = {
        "spark.sql.legacy.timeParserPolicy": policy,
        "spark.sql.ansi.enabled": ansi,
    }
    with changed_settings(spark, settings):
        check(dates.parse_added_date, valid | dict.fromkeys(invalid))


def test_parse_date_uses_first_matching_format(check):
    cases = {
        "01/02/2020": date(2020, 2, 1),
        " 01/13/2020": date(2020, 1, 13),
        "13/13/2020": None,
    }
    check(lambda value: dates.parse_date(value, ["dd/MM/yyyy", "MM/dd/yyyy"]), cases)


def test_list_items_are_trimmed_before_deduplication(check):
    check(
        lists.list_items,
        {"B, A,A ,, B": ["B", "A"], " , ": [], "\tA": ["\tA"], None: None},
    )


@pytest.mark.parametrize("separator", ["|", ".", " and ", "\\"])
def test_list_separator_is_matched_literally(check, separator):
    check(
        lambda value: lists.list_items(value, separator),
        {f"a,b{separator}c": ["a,b", "c"]},
    )


def test_rejects_empty_separator(spark):
    with pytest.raises(ValueError, match="separator"):
        lists.list_items(F.col("value"), "")


def test_replaces_line_breaks_and_trims_whitespace(check):
    check(text.single_line, {"a\r\n\nb\r": "a b ", "a\tb": "a\tb", None: None})
    check(text.strip_blanks, {" \t\xa0a b\xa0": "a b", "  ": ""})


def test_normalizes_and_tokenizes_text(check):
    check(text.fold_case_and_spacing, {" ANN\xa0\tLee\n": "ann lee"})
    check(
        text.strip_accents, {"Zoë": "Zoe", "Zoë": "Zoe", "Søren": "Søren", None: None}
    )
    check(text.words, {"The reef, the RÉCIF 2": ["the", "reef", "récif", "2"]})


def test_keys_are_padded_and_never_truncated(check):
    check(
        lambda value: keys.format_padded_key(value, 3),
        {7: "dt007", 2**33: "dt8589934592"},
        "bigint",
    )
    check(
        keys.key_number,
        {"dt007": 7, "dt" + "9" * 22: 10**22 - 1, "dt": None, "x7": None},
    )
    check(keys.hash_key, {"Zoë": hashlib.sha256("Zoë".encode()).hexdigest()})


def _fields(record):
    raw_fields = csv_records.split_record(record)
    unquoted_fields = F.transform(raw_fields, csv_records.unquote)
    return F.when(csv_records.is_well_formed(record, raw_fields), unquoted_fields)


def test_csv_writer_records_round_trip(check):
    rng, cases = random.Random(3), {}
    rows = [
        ["".join(rng.choices('a ,"\\\r\n😀', k=k)) for k in (3, 0, 6)]
        for _ in range(200)
    ]
    for fields in [*rows, ['"a' * 50_000, "b"]]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        cases[buffer.getvalue().removesuffix("\r\n")] = fields
    check(_fields, cases)


def test_rejects_malformed_records(check):
    check(
        _fields,
        dict.fromkeys(['a,"b', 'a"b,c', '"a"b,c', '"a" ,c', "a\nb,c", "a,b\r", '"']),
    )

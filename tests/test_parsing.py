"""Tests for request body and CSV parsing against Python's standard parsers. Malformed inputs are synthetic."""

import csv
import json
import math
import random
import re

from pyspark.sql import functions as F

from payrisk.functions.csv_fields import split_fields
from payrisk.runtime import create_local_df
from payrisk.schema import REQUEST_FIELDS
from tests.support import column

JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
# Fragments that try to break out of the JSON wrapper around a request body and inject new elements.
JSON_INJECTION_FRAGMENTS = [
    '],"x":[1',
    '}],"x":[{',
    "]}",
    '],"parts":[{},{',
    '},{"seal":"0"}]}',
    "},{",
    '],"complete":true} junk',
    ',"',
]


def refuse(constant: str):
    raise ValueError(constant)


def decode_in_python(body: str | None) -> tuple:
    try:
        payload = json.loads(body or "", parse_constant=refuse, parse_int=float)
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return "bad_json", [], None
    values = {name: payload.get(name, 0.0) for name in REQUEST_FIELDS}
    for name, value in values.items():
        if (
            isinstance(value, bool)
            or isinstance(value, str)
            and JSON_NUMBER.fullmatch(value)
        ):
            values[name] = float(value)
    invalid = sorted(
        n
        for n, v in values.items()
        if v is not None and not (isinstance(v, float) and math.isfinite(v))
    )
    return (
        ("bad_field", invalid, None)
        if invalid
        else ("valid", [], list(values.values()))
    )


def corrupt_text(text: str, rng: random.Random) -> str:
    position = rng.randrange(len(text) + 1)
    fragment = rng.choice(
        [*'{}[]",:\\ .-e0\t', "", "NaN", "\\u0065", *JSON_INJECTION_FRAGMENTS]
    )
    return text[:position] + fragment + text[position + rng.randrange(2) :]


def split_in_spark(spark, lines: list[str]) -> list:
    df = create_local_df(spark, enumerate(lines), "row_key int, line string")
    return column(df.withColumn("fields", split_fields(F.col("line"))), "fields")


def test_split_fields_matches_csv_reader_on_well_formed_lines(spark):
    rng = random.Random(5)
    fields = [
        "",
        " ",
        "a",
        'a"b',
        ' "a"',
        'a""',
        '""',
        '""""',
        '"a,b"',
        '"a"",""b"',
        '","',
        "\\",
        '"\\"',
        "é ",
    ]
    lines = [",".join(rng.choices(fields, k=rng.randrange(2, 7))) for _ in range(3000)]
    lines.append('"' + 'long "" ' * 15_000 + '",x')
    assert split_in_spark(spark, lines) == list(csv.reader(lines))


def test_unterminated_quote_returns_null(spark):
    assert split_in_spark(spark, ['"', 'a,"b,c', '"a""', '"a","b"",']) == [None] * 4


def test_non_enclosing_quotes_are_treated_as_literals(spark):
    assert split_in_spark(spark, ['"a"b,c', 'a,b"']) == [['"a"b', "c"], ["a", 'b"']]

"""Field parsing for single-line CSV records, for files that need line-level validation.

Fields may be enclosed in double quotes, with embedded quotes escaped by doubling; quotes elsewhere are literal.
Spark's CSV reader repairs or drops malformed records, but quarantining a line requires the reason it failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions.numeric import is_finite

# Strings treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "NaN", "null")

_QUOTED_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?>{_QUOTED_PREFIX}"(?![^,])|[^,]*+)'
_QUOTED_FIELD = rf'\A{_QUOTED_PREFIX}"\z'
_UNCLOSED_QUOTE = rf"\A(?:(?!{_QUOTED_PREFIX}\z){_FIELD},)*+{_QUOTED_PREFIX}\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER = r"\A[+-]?\d++\z"
_SHORT_INTEGER = r"\A[+-]?\d{1,18}\z"


def has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


def split_fields(line: Column) -> Column:
    """Split a line into untrimmed fields, or return null if it has an unclosed quote."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"') & field.rlike(_QUOTED_FIELD), unquoted
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    simple_split = F.when(~line.contains('"'), F.split(line, ","))
    return simple_split.when(
        ~has_unclosed_quote(line), F.transform(raw_fields, unquote)
    )


def null_if_marker(field: Column) -> Column:
    return F.when(~field.isin(*NULL_MARKERS), field)


def is_short_integer(field: Column) -> Column:
    """Check that a field has 1 to 18 digits and an optional sign, which guarantees it fits in a bigint."""
    return field.rlike(_SHORT_INTEGER)


def parse_field(field: Column, data_type: str) -> Column:
    """Strictly parse a field as a string, int or finite double, returning null if it is invalid."""
    if data_type == "int":
        return F.when(field.rlike(_INTEGER), field.try_cast("int"))
    if data_type == "double":
        return F.when(
            field.rlike(_DECIMAL) & is_finite(field.try_cast("double")),
            field.try_cast("double"),
        )
    return field

"""Strict CSV splitting and type conversion, so that malformed values are reported rather than silently coerced."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Tokens that represent a missing value in an export.
MISSING_TOKENS = ("", "NA", "NaN", "null")

# Possessive quantifiers prevent backtracking, keeping matching linear in the field length.
_FIELD_AND_COMMA_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def has_unclosed_quote(record: Column) -> Column:
    return regexp_count(record, lit('"')) % 2 == 1


def split_record(record: Column) -> Column:
    """Split a record into unquoted fields, with null for missing values. Assumes its quotes are balanced."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN))
    return transform(fields, lambda field: null_if_missing(_unquote(field)))


def null_if_missing(field: Column) -> Column:
    return when(~field.isin(*MISSING_TOKENS), field)


def to_integer(field: Column) -> Column:
    """Parse the field as a 32-bit integer, or null if invalid. Unlike a cast, this rejects surrounding whitespace."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("int"))


def to_finite_double(field: Column) -> Column:
    """Parse the field as a finite double, or null if invalid. Unlike a cast, this rejects 'inf', '1d' and hex."""
    number = field.try_cast("double")
    return when(field.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)

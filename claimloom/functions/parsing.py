"""Strict parsing of dates, amounts and CSV fields. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, replace, split, when

from claimloom.schemas import MONEY

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_AMOUNT = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_NEXT_CSV_FIELD = r'\G(?:"([^"]*+(?:""[^"]*+)*+)",|([^,"]*+),)'


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date. A plain cast would also accept bare years, spaces and times."""
    return when(matches(text, _ISO_DATE), text.try_cast("date"))


def amount(text: Column) -> Column:
    """Parse a monetary amount in plain decimal notation with at most two decimal places."""
    return when(matches(text, _AMOUNT), text.try_cast(MONEY))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, followed by the unparsed remainder.

    The last element is empty for a well-formed line. For lines with quotes, a single regex pass
    terminates each field with a newline, which cannot occur within a line. Any remaining doubled
    quotes can then only come from quoted fields.
    """
    terminated = concat(line, lit(","))
    newline_delimited = regexp_replace(terminated, _NEXT_CSV_FIELD, "$1$2\n")
    unquoted = split(replace(newline_delimited, lit('""'), lit('"')), "\n")
    return when(line.contains('"'), unquoted).otherwise(split(terminated, ","))

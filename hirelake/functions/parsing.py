"""Parse numbers, timestamps and dates from feed strings.

Spark's casts are too permissive ('1d' casts to a double and '86400' to a year), so input is checked
against a pattern first. Invalid input yields null. Results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    translate,
    unix_micros,
    when,
)

_SPACE = r"\p{IsWhite_Space}*+"
_NUMBER = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:e[+-]?\d++)?|nan|-?infinity"
_CURRENCY = r"(?:R\$|[$€£])?"
_INFORMAL_AMOUNT = (
    rf"\A *{_CURRENCY} ?([1-9]\d{{0,2}}(?:[,. ]\d{{3}})+|\d+)(?:[.,](\d\d?))?"
    rf" ?([kK]?) ?{_CURRENCY} *\z"
)
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_INSTANT = (
    rf"\A{_SPACE}({_DATE})(?:[T ](\d\d)(?::(\d\d)(?::(\d\d)(?:[.,](\d+))?)?)?"
    rf"(Z|[+-]\d\d(?::?\d\d)?)?)?{_SPACE}\z"
)
_COMPLETE_INSTANT = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_salary(text: Column) -> Column:
    """Parse a decimal, NaN or infinity as a double. Values like '50k' or '60,000' yield null."""
    number = regexp_extract(text, rf"(?i)\A{_SPACE}({_NUMBER}){_SPACE}\z", 1)
    return number.try_cast("double")


def parse_informal_salary(text: Column) -> Column:
    """Parse an amount that may have a currency symbol, thousands separators or a 'k' suffix."""
    digits = translate(regexp_extract(text, _INFORMAL_AMOUNT, 1), ",. ", "")
    fraction = regexp_extract(text, _INFORMAL_AMOUNT, 2)
    exponent = when(regexp_extract(text, _INFORMAL_AMOUNT, 3) != "", "e3").otherwise("")
    return when(digits != "", concat(digits, lit("."), fraction, exponent)).try_cast(
        "double"
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with optional time, fraction and offset, defaulting to UTC."""
    with_separators = regexp_replace(text, _INSTANT, r"$1T$2:$3:$4.$5\0$6")
    with_time = regexp_replace(with_separators, "(?<=[T:])(?=[:.])", "00")
    with_offset = regexp_replace(with_time, r"\.\d+\z", "$0Z")
    normalized = when(text.rlike(_COMPLETE_INSTANT), text).when(
        text.rlike(_INSTANT), with_offset
    )
    return normalized.try_cast("timestamp")


def parse_posted_date(text: Column) -> Column:
    """Parse a leading date without time zone conversion, or epoch seconds as a UTC date."""
    epoch_day = floor(text.try_cast("long") / SECONDS_PER_DAY).cast("int")
    return when(text.rlike(r"\A\d{1,11}\z"), date_from_unix_date(epoch_day)).otherwise(
        parse_leading_date(text)
    )


def parse_leading_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd prefix as a date, ignoring any trailing text."""
    return regexp_extract(text, rf"\A{_DATE}", 0).try_cast("date")


def period_number(timestamp: Column, period_micros: int) -> Column:
    """Count the whole periods of `period_micros` microseconds from the epoch to `timestamp`."""
    elapsed = unix_micros(timestamp)
    return call_function(
        "div", elapsed - pmod(elapsed, lit(period_micros)), lit(period_micros)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def format_instant(timestamp: Column) -> Column:
    """Format a timestamp as an ISO-8601 UTC string that round-trips through `parse_instant`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast(
        "string"
    )
    return concat(translate(utc_string, " ", "T"), lit("+00:00"))

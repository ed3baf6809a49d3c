"""Date and time helpers. Timestamps are ``timestamp_ntz``, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_sub,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    weekday,
    when,
)

from riskloom import domain
from riskloom.functions.labels import lookup
from riskloom.functions.text import WHITE_SPACE_PATTERN

# Accepted French and English month names, in lowercase.
MONTH_NAMES = {
    1: ("janvier", "january", "jan"),
    2: ("février", "fév", "february", "feb"),
    3: ("mars", "march", "mar"),
    4: ("avril", "avr", "april", "apr"),
    5: ("mai", "may"),
    6: ("juin", "june", "jun"),
    7: ("juillet", "juil", "july", "jul"),
    8: ("août", "august", "aug"),
    9: ("septembre", "september", "sep"),
    10: ("octobre", "october", "oct"),
    11: ("novembre", "november", "nov"),
    12: ("décembre", "déc", "december", "dec"),
}

_SPACE = WHITE_SPACE_PATTERN
_YEAR = r"(?!0000)\d{4}"
_ZONE = r"(?:[Zz]|[+-](?:[01]\d|2[0-3]):?[0-5]\d)"
_ISO, _NUMERIC, _SPELLED = (
    rf"^{_SPACE}*+{pattern}{_SPACE}*+\z"
    for pattern in (
        rf"({_YEAR}-\d\d?-\d\d?)(?:[Tt](\d\d?:\d\d?:\d\d?){_ZONE}?)?",
        rf"(\d\d?)/(\d\d?)/({_YEAR})",
        rf"(\d\d?){_SPACE}++(\p{{L}}++){_SPACE}++({_YEAR})",
    )
)


def timestamp_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` alone would apply the system time zone."""
    return lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def season(moment: Column) -> Column:
    season_by_month = {
        month: name for name, months in domain.SEASON_MONTHS.items() for month in months
    }
    return lookup(F.month(moment), season_by_month)


def week_start(moment: Column) -> Column:
    """Return the date of the Monday on or before ``moment``."""
    day = moment.cast("date")
    return date_sub(day, weekday(day))


def parse_publication_date(text: Column) -> Column:
    """Parse a scraped date string into a timestamp, or null if it is invalid or unrecognized.

    The entire string must match one of these formats: an ISO date with an optional time,
    ``15/04/2026``, or ``15 avril 2026`` in French or English. Time zone offsets are dropped
    without conversion.
    """
    month_by_name = {
        name: str(month) for month, names in MONTH_NAMES.items() for name in names
    }
    day, month_name, year = (
        regexp_extract(text, _SPELLED, group) for group in (1, 2, 3)
    )
    normalized_date = concat(
        year, lit("-"), lookup(lower(month_name), month_by_name), lit("-"), day
    )
    return (
        when(text.rlike(_ISO), regexp_replace(text, _ISO, "$1 $2"))
        .when(text.rlike(_NUMERIC), regexp_replace(text, _NUMERIC, "$3-$2-$1"))
        .otherwise(normalized_date)
        .try_cast("timestamp_ntz")
    )

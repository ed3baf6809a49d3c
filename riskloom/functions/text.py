"""Text trimming, case conversion and truncation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    substr,
    substring,
    trim,
    upper,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"

# Matches any run of whitespace except a single ASCII space, which needs no replacement.
_COLLAPSIBLE_SPACE_PATTERN = f"{WHITE_SPACE_PATTERN}(?:{WHITE_SPACE_PATTERN}++|(?<! ))"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``F.trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_white_space(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, _COLLAPSIBLE_SPACE_PATTERN, " "))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def upper_first(text: Column) -> Column:
    """Uppercase the first character and leave the rest unchanged."""
    return concat(upper(substring(text, 1, 1)), substr(text, lit(2)))


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def truncate_text(text: Column, max_length: int) -> Column:
    """Return the first ``max_length`` characters, followed by ``...`` if the text is longer."""
    truncated = concat(substring(text, 1, max_length), lit("..."))
    return when(length(text) > max_length, truncated).otherwise(text)

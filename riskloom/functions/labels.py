"""Column expressions for lookups, binning and display labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    try_element_at,
    when,
)

from riskloom import domain
from riskloom.functions.text import null_if_empty, strip


def lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    map_column = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(map_column, key)


def assign_band(value: Column, thresholds: Sequence, labels: Sequence) -> Column:
    """Return the value's band label. Each threshold is the next band's inclusive lower bound."""
    band_label = when(value >= thresholds[-1], labels[-1])
    for threshold, label in zip(thresholds, labels):
        band_label = band_label.when(value < threshold, label)
    return band_label


def label_ordinal(label: Column | str, labels: Sequence[str]) -> Column:
    """Return the 1-based position of ``label`` in ``labels``, or null if it is missing."""
    return lookup(
        label, {name: ordinal for ordinal, name in enumerate(labels, start=1)}
    )


def age_band(age: Column) -> Column:
    return assign_band(age, domain.AGE_BAND_LIMITS, domain.AGE_BANDS)


def bmi_class(bmi: Column) -> Column:
    return assign_band(bmi, domain.BMI_CLASS_LIMITS, domain.BMI_CLASSES)


def region_label(region: Column) -> Column:
    """Return the French region label. Unknown regions pass through so charts still show them."""
    return coalesce(lookup(lower(strip(region)), domain.REGION_LABELS), region)


def client_label(client_id: Column, first_name: Column, last_name: Column) -> Column:
    """Return the client's full name, or ``client <id>`` if both names are null or blank."""
    full_name = concat_ws(
        " ", null_if_empty(strip(first_name)), null_if_empty(strip(last_name))
    )
    return coalesce(null_if_empty(full_name), concat(lit("client "), client_id))

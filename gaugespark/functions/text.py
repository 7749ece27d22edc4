"""String cleaning for ids and names entered manually in a telemetry system."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    trim,
    upper,
    when,
)

from gaugespark.functions import ColumnOrName, column

# A groundwater well number at the start of a site name, such as L37/0024.
WELL_NUMBER_PATTERN = "^[A-Z]+[0-9]+/[0-9]+"
# A surface water or rainfall site number: any id that starts with a digit.
SITE_NUMBER_PATTERN = "^[0-9]"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def normalise_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def blank_to_null(text: ColumnOrName) -> Column:
    """Return the stripped text, or null if it is empty."""
    return nullif(strip(text), lit(""))


def extract_well_number(site_name: ColumnOrName) -> Column:
    """Return the upper-case well number at the start of a site name, or null if there is none."""
    return regexp_substr(upper(site_name), lit(WELL_NUMBER_PATTERN))


def extract_site_number(ext_id: ColumnOrName) -> Column:
    """Return the full stripped id if it starts with a digit, otherwise null."""
    stripped = strip(ext_id)
    return when(stripped.rlike(SITE_NUMBER_PATTERN), stripped)


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in a small Python mapping, returning null if it is missing."""
    key = column(key)
    return coalesce(
        *(when(key == map_key, value) for map_key, value in mapping.items()), lit(None)
    )

"""Parse the name, release year and genres of a catalogue entry."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    sort_array,
    split,
    transform,
    trim,
    when,
)

# Group 1 is the name and group 2 the year. Unlike $, \z does not allow a trailing newline.
TITLE_YEAR_PATTERN = r"(?s)\A(.*) \(([0-9]{4})\) *\z"


def extract_title_name(title_col: str, pattern: str = TITLE_YEAR_PATTERN) -> Column:
    """Extract the text before a year suffix such as " (1987)", or null if there is no suffix."""
    return when(
        regexp_like(title_col, lit(pattern)), regexp_extract(title_col, pattern, 1)
    )


def title_year(title_col: str, pattern: str = TITLE_YEAR_PATTERN) -> Column:
    """Extract the year from a suffix such as " (1987)", or null if there is no suffix."""
    return regexp_extract(title_col, pattern, 2).try_cast("int")


def parse_genres(genres_col: str) -> Column:
    """Parse a "|"-delimited list into sorted, distinct, lowercase names (empty for null)."""
    names = transform(
        split(lower(coalesce(genres_col, lit(""))), r"\|"), lambda n: trim(n)
    )
    return sort_array(array_distinct(array_remove(names, "")))

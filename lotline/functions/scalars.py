"""Row-level conversions. Invalid input produces null instead of failing the job."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor with \z because $ would accept a trailing newline. Year 0000 is invalid.
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BIGINT_LIMIT = 2.0**63


def map_codes_to_labels(
    column: str, labels: Mapping[int, str], default: str | None = None
) -> Column:
    """Map codes to labels, using ``default`` for unknown codes and nulls."""
    label_expr = F.lit(default)
    for code, label in reversed(list(labels.items())):
        label_expr = F.when(F.col(column) == code, label).otherwise(label_expr)
    return label_expr


def years_since(column: str, as_of_year: int) -> Column:
    """Return the number of years from the year in ``column`` to ``as_of_year``."""
    return F.lit(as_of_year) - F.col(column)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null where the denominator is zero."""
    return F.try_divide(numerator, denominator)


def iso_date(column: str) -> Column:
    """Parse a string as a date, returning null unless it is a valid ``YYYY-MM-DD`` date."""
    value = F.col(column)
    return F.when(value.rlike(_ISO_DATE), value.try_cast("date"))


def whole_number(column: str) -> Column:
    """Cast a double to bigint, returning null unless the cast is lossless."""
    value = F.col(column)
    in_range = (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT)
    return F.when(in_range & (F.rint(value) == value), value.try_cast("bigint"))

"""Column expressions that validate and normalise ratings, timestamps and keys."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_replace, translate, when

LOWEST_RATING, HIGHEST_RATING = 0.0, 10.0

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UUID_DIGITS = r"(?:\p{XDigit}{4}-?){7}\p{XDigit}{4}"
_ANY_UUID = rf"^(?:{_UUID_DIGITS}|\{{{_UUID_DIGITS}\}})\z"
_CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def valid_rating_or_null(rating: str) -> Column:
    """Return the rating if it is within the valid range, else null."""
    in_range = f"{rating} >= {LOWEST_RATING} AND {rating} <= {HIGHEST_RATING}"
    return expr(f"if({in_range}, {rating}, NULL)")


def floor_timestamp(timestamp: str, interval_micros: int) -> Column:
    """Floor a timestamp to a multiple of ``interval_micros``, regardless of session time zone."""
    micros = f"unix_micros({timestamp})"
    return expr(f"timestamp_micros({micros} - pmod({micros}, {interval_micros}))")


def canonical_uuid(key: str) -> Column:
    """Normalise a UUID to lower-case 8-4-4-4-12 format, or return null if the key is not a UUID.

    Any case is accepted, as are a hyphen after any group of four digits and one pair of braces.
    """
    digits = translate(key, "ABCDEF{}-", "abcdef")
    hyphenated = regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    raw = col(key)
    return when(raw.rlike(_CANONICAL_UUID), raw).when(raw.rlike(_ANY_UUID), hyphenated)

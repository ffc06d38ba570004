"""Parse numbers from text. Invalid input returns null and never raises, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the first run of ASCII digits and dots, if it is a well-formed decimal.
NUMBER_PATTERN = r"^[^0-9.]*+([0-9]++\.?+[0-9]*+|\.[0-9]++)(?!\.)"

_COMMON_FORMAT_PATTERN = r"^[0-9]++\.?+[0-9]*+ "
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_INTEGER_PART_PATTERN = r"^ *+([+-]?[0-9]++)(?:\.[0-9]*+)? *+\z"
_DECIMAL_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def unit_number(text: Column, pattern: str = NUMBER_PATTERN) -> Column:
    """Extract the numeric value from text such as ``19.5 kmpl``.

    The default pattern does not interpret signs, exponents or commas: ``1,142 CC`` parses as 1
    and ``-76 bhp`` as 76, while ``bhp``, ``1.2.3`` and ``approx. 18`` return null. Values that
    overflow a double also return null.
    """
    match = F.regexp_extract(text, pattern, 1)
    if pattern != NUMBER_PATTERN:
        number = _cast_match(match, "double")
        return F.when(is_finite(number), number)
    # Fast path: splitting the common format at its space is cheaper than a regex capture.
    match = F.when(
        text.rlike(_COMMON_FORMAT_PATTERN), F.substring_index(text, " ", 1)
    ).otherwise(match)
    return F.nullif(_cast_match(match, "double"), F.lit(float("inf")))


def whole_number(text: Column) -> Column:
    """Parse decimal text as a 32-bit integer, trimming spaces and truncating any fraction."""
    return _cast_match(F.regexp_extract(text, _INTEGER_PART_PATTERN, 1), "int")


def parse_double(text: Column) -> Column:
    """Parse a double with an optional sign, fraction, exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")


def parse_as_type(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``. Integers must consist of an optional sign and ASCII digits."""
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        text = F.when(text.rlike(_INTEGER_PATTERN), text)
    return text.try_cast(data_type)


def infer_data_type(text: Column) -> Column:
    """Aggregate to the narrowest of ``INFERRED_TYPES`` that fits all values; null if none exist."""
    integer_rank = (
        F.when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    type_rank = (
        F.when(text.rlike(_INTEGER_PATTERN), integer_rank)
        .when(text.rlike(_DECIMAL_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )
    return F.get(F.lit(list(INFERRED_TYPES)), F.max(type_rank))


def mask_digits(text: Column) -> Column:
    """Replace each run of digits with ``#``, so ``1,142 CC`` becomes ``#,# CC``."""
    return F.regexp_replace(text, "[0-9]+", "#")


def round_to_integer(number: Column) -> Column:
    """Round half away from zero like ``round``, without allocating a decimal per value."""
    nearest_even = F.rint(number)
    is_tie = F.abs(number - nearest_even) == 0.5
    # Adding zero normalises -0.0 to 0.0.
    return F.when(is_tie, number + F.signum(number) * 0.5).otherwise(nearest_even + 0.0)


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def _cast_match(match: Column, data_type: str) -> Column:
    # Convert empty matches to null first, since a failed try_cast creates a JVM exception.
    return F.nullif(match, F.lit("")).try_cast(data_type)

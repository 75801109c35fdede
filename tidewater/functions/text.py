"""Column expressions for the raw text of landing files.

Every field of a landing CSV arrives as text. These helpers decide whether a
field is blank, strip surrounding white space, and type timestamps and
decimals strictly, all as JVM-side expressions that stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# White space stripped from fields: the Unicode White_Space characters plus the
# ASCII separator controls U+001C..U+001F (the set Python's str.strip() removes).
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Layout of a reading time: 'yyyy-MM-dd HH:mm:ss' with a 24-hour clock.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# A plain decimal: optional sign, digits, optional point followed by digits.
_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"

# Plain text that neither starts nor ends with white space, as almost every field is.
_TRIMMED_PATTERN = r"\A[!-~](?:[ -~]*[!-~])?\z"

VALUE_TYPE = DecimalType(38, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (tabs included); NULL stays NULL.

    ``trim`` looks every character up in the set of white space, so only text
    that may need it goes through it.
    """
    c = _col(c)
    return F.when(c.rlike(_TRIMMED_PATTERN), c).otherwise(F.trim(c, F.lit(WHITE_SPACE_CHARS)))


def is_blank(c: Column | str) -> Column:
    """True when the field is NULL, empty or only white space. Never NULL."""
    c = _col(c)
    starts_visibly = (c >= F.lit("!")) & (c < F.lit("\x7f"))
    return c.isNull() | F.when(starts_visibly, False).otherwise(strip_ws(c) == F.lit(""))


def empty_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; any other text is kept as read."""
    c = _col(c)
    return F.when(c != "", c)


def _typed(c: Column | str, pattern: str, kind: DataType | str) -> Column:
    """Cast text that matches the pattern as it is or once trimmed; any other is NULL."""
    c = _col(c)
    t = strip_ws(c)
    return F.when(c.rlike(pattern), c.try_cast(kind)).when(t.rlike(pattern), t.try_cast(kind))


def parse_timestamp(c: Column | str) -> Column:
    """Strictly type a reading time as TIMESTAMP_NTZ after trimming.

    Only 'yyyy-MM-dd HH:mm:ss' naming a real calendar date and time is
    accepted; anything else (blank, ISO 'T...Z', day-first, Feb 30) is NULL.
    The pattern check guards the conversion, so it never raises under ANSI
    mode and does not depend on the session time zone.
    """
    return _typed(c, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_decimal(c: Column | str) -> Column:
    """Type a reading value as decimal(38,10) after trimming; NULL unless plain."""
    return _typed(c, _DECIMAL_PATTERN, VALUE_TYPE)


def timestamp_malformed(c: Column | str) -> Column:
    """A non-blank reading time that cannot be typed."""
    return F.when(parse_timestamp(c).isNotNull(), False).otherwise(~is_blank(c))


def value_malformed(c: Column | str) -> Column:
    """A non-blank reading value that is not a plain decimal."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_PATTERN), False).otherwise(~is_blank(c) & ~strip_ws(c).rlike(_DECIMAL_PATTERN))


def round_half_up(c: Column | str, places: int) -> Column:
    """Decimal rounding with halves away from zero (2.345 -> 2.35, -2.345 -> -2.35)."""
    return F.round(_col(c), places)

"""Reading response text as numbers.

A response counts as a number when, after removing outer white space, it is an
ASCII decimal: optional sign, digits with an optional fraction (or a bare
fraction), an optional exponent, or the words ``inf``/``infinity``. Everything
else becomes null, and so does NaN. Spark's own cast would also accept forms
such as ``1d`` or hexadecimal floats, so it only sees text made of the
characters of that grammar (or an infinity word); on such text the cast
accepts exactly ``NUMBER_PATTERN``. A character check is cheaper per row than
running the pattern itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# ASCII decimal number with optional sign and exponent, or signed infinity.
NUMBER_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$"

# Characters a decimal number in that grammar is made of.
NUMBER_CHARS = "0123456789+-.eE"
# Infinity words the grammar accepts, lower-cased.
INFINITY_WORDS = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]

# Texts that mark a missing answer, compared after stripping and upper-casing.
MISSING_MARKERS = ["", "NA", "NAN", "NULL"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around responses: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_number(c: Column | str, data_type: DataType | None = None) -> Column:
    """Parse a response as a double; unreadable text and NaN give null.

    Numeric input is only widened to double (with NaN turned into null), so the
    function can be applied to tables whose responses are already numbers.
    """
    c = _col(c)
    if isinstance(data_type, NumericType):
        return nan_to_null(c.cast("double"))
    if data_type is not None and not isinstance(data_type, StringType):
        c = c.cast("string")
    text = strip_space(c)
    # No NaN spelling passes the check, so the parsed value is never NaN.
    plain = F.translate(text, NUMBER_CHARS, "") == F.lit("")
    return F.when(plain | F.lower(text).isin(INFINITY_WORDS), text.try_cast("double"))


def to_finite(c: Column | str, data_type: DataType | None = None) -> Column:
    """Parse a response like :func:`to_number`; infinity gives null too."""
    value = to_number(c, data_type)
    return F.when(F.abs(value) < float("inf"), value)


def is_missing_marker(c: Column | str) -> Column:
    """True for null or for text that marks a missing answer (``NA``, ``nan``...)."""
    c = _col(c)
    return c.isNull() | F.upper(strip_space(c)).isin(MISSING_MARKERS)

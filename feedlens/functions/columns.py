"""Column expressions used by the cleaners and questions.

Every function takes and returns a ``Column`` built from Spark's own
expressions, so it runs inside whole-stage code generation and works the same
on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.schemas import AGE_BANDS, SAVE_LOCATION_MARKER, TIMESTAMP_PATTERN

# Digits, an optional decimal part and an optional k (thousand) or M (million).
_COUNT_SHAPE = r"^[0-9]+(\.[0-9]+)?[kM]?\z"
_SUFFIX_DIGITS = {"k": 3, "M": 6}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_abbreviated_count(c: Column | str) -> Column:
    """Parse follower counts such as ``873``, ``25k``, ``1.5k`` or ``8M`` to int.

    Spaces around the text are ignored. The number is scaled by its suffix and
    rounded down. The arithmetic is done on the digit string (the fraction is
    shifted left by the suffix's zeros), so no floating point or decimal
    rounding can change the result. Anything else - signs, commas, ``K``, a bare
    suffix, empty text or a result above the 32-bit range - gives NULL.
    """
    text = F.trim(_col(c))
    whole = F.regexp_extract(text, r"^([0-9]+)", 1)
    fraction = F.regexp_extract(text, r"^[0-9]+\.([0-9]+)", 1)
    suffix = F.regexp_extract(text, r"([kM])$", 1)
    shift = F.lit(0)
    for letter, zeros in _SUFFIX_DIGITS.items():
        shift = F.when(suffix == letter, F.lit(zeros)).otherwise(shift)
    # First `shift` digits of the fraction, padded with zeros.
    moved = F.concat(fraction, F.lit("0" * max(_SUFFIX_DIGITS.values()))).substr(F.lit(1), shift)
    digits = F.concat(whole, moved)
    return F.when(text.rlike(_COUNT_SHAPE), digits.try_cast("int"))


def strip_marker(c: Column | str, marker: str = SAVE_LOCATION_MARKER) -> Column:
    """Remove every occurrence of ``marker`` (literal text, not a pattern)."""
    return F.replace(_col(c), F.lit(marker), F.lit(""))


def concat_names(first: Column | str, last: Column | str, sep: str = "") -> Column:
    """Join first and last name with ``sep``; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(sep), _col(last))


def parse_timestamp(c: Column | str, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Parse wall-clock text in exactly ``pattern``; any other form gives NULL.

    Uses the session time zone, so the wall clock is kept. The ``try_`` form
    returns NULL instead of failing under ANSI mode.
    """
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def pack_coordinates(lat: Column | str, lon: Column | str) -> Column:
    """Two-element array, latitude first. A NULL input is a NULL element."""
    return F.array(_col(lat).cast("double"), _col(lon).cast("double"))


def age_group(c: Column | str, bands=AGE_BANDS) -> Column:
    """Label an age with its band (``18-24`` ... ``50+``); NULL outside the bands."""
    age = _col(c)
    label = None
    for name, low, high in reversed(bands):
        test = age >= low if high is None else age.between(low, high)
        label = F.when(test, F.lit(name)) if label is None else F.when(test, F.lit(name)).otherwise(label)
    return label


def extract_year(c: Column | str) -> Column:
    """Calendar year of a timestamp as int; NULL for NULL."""
    return F.year(_col(c))


def decode_bytes(c: Column | str) -> Column:
    """Payload bytes as text. Invalid UTF-8 is carried through, not rejected."""
    return _col(c).cast("string")


def null_if_in(c: Column | str, values) -> Column:
    """NULL when the whole value equals one of ``values`` (exact match)."""
    col = _col(c)
    return F.when(~col.isin(list(values)), col)

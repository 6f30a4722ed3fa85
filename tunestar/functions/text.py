"""Text and identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunestar.schemas import PLAY_PAGE

# A user id is a decimal integer: optional sign, then digits only.
_DECIMAL_INTEGER = r"^[+-]?[0-9]+$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_play(page: Column | str = "page") -> Column:
    """True for play events: the page is exactly ``NextSong``."""
    return _c(page) == F.lit(PLAY_PAGE)


def is_decimal_integer(text: Column | str) -> Column:
    """True when the text is a decimal integer that fits in 64 bits."""
    text = _c(text)
    return text.rlike(_DECIMAL_INTEGER) & text.try_cast("long").isNotNull()


def user_id_from_text(text: Column | str) -> Column:
    """Text user id -> 64-bit integer; null when it is not a decimal integer."""
    text = _c(text)
    return F.when(text.rlike(_DECIMAL_INTEGER), text.try_cast("long"))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; null when either part is null."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def play_natural_key(session_id: Column | str, ts: Column | str) -> Column:
    """Natural key of a play: ``<sessionId>-<ts>`` in decimal."""
    return F.concat(_c(session_id).cast("string"), F.lit("-"), _c(ts).cast("string"))


def fill_missing_marker(col: Column | str, data_type: str) -> Column:
    """Replace a null with the ``NaN`` marker: the float NaN for doubles, the
    text ``'NaN'`` for strings. Other values, empty strings included, stay."""
    c = _c(col)
    if data_type == "double":
        return F.coalesce(c, F.lit(float("nan")))
    if data_type == "string":
        return F.coalesce(c, F.lit("NaN"))
    return c

"""Date expressions: partition keys from date text, strict parsing, ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of the export's dates: two-digit day, two-digit month, four-digit year.
EXPORT_DATE_FORMAT = "dd/MM/yyyy"
EXPORT_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# Position of each partition key among the '/'-separated pieces of the date text.
_PIECE = {"day": 0, "month": 1, "year": 2}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_piece(text: Column | str, key: str) -> Column:
    """One partition key ('year', 'month' or 'day') cut from a date text.

    The text is split at each '/', and the piece is taken as it is: no
    validation, padding or trimming. A missing piece or a null text gives null.
    An empty piece also gives null, since a partition directory cannot hold an
    empty value and Spark reads it back as null.
    """
    piece = F.get(F.split(_col(text), "/"), _PIECE[key])
    return F.when(piece != "", piece)


def date_pieces(text: Column | str) -> dict[str, Column]:
    """``{'year': ..., 'month': ..., 'day': ...}`` cut from a date text."""
    return {k: date_piece(text, k) for k in ("year", "month", "day")}


def parse_strict_date(text: Column | str, fmt: str = EXPORT_DATE_FORMAT,
                      pattern: str | None = EXPORT_DATE_PATTERN) -> Column:
    """A date when the text is exactly ``fmt`` and names a real calendar day.

    Unpadded (``5/3/2023``), ISO, blank-prefixed and impossible days
    (``31/04/2023``) give null instead of failing the job.
    """
    c = _col(text)
    parsed = F.try_to_date(c, fmt)
    if pattern is None:
        return parsed
    return F.when(c.rlike(pattern), parsed)


def pad_key(key: Column | str) -> Column:
    """A partition key as two-digit text when it reads as an integer.

    Surrounding blanks are ignored; anything that is not an integer, and null,
    gives null.
    """
    n = F.trim(_col(key)).try_cast("int")
    return F.when(n.isNotNull(), F.format_string("%02d", n))


def days_since(date: Column | str, as_of: dt.date) -> Column:
    """Calendar days from ``date`` to ``as_of``: negative for later dates,
    null for a null date."""
    return F.datediff(F.lit(as_of), _col(date))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))

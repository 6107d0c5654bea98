"""Text expressions: column names, amounts and name pieces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional sign: no exponent, no thousands
# separator, no currency text.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def snake_case_name(name: str) -> str:
    """Lower case, with '_' for each space and hyphen ('Sub-Category' gives
    'sub_category')."""
    return name.lower().replace(" ", "_").replace("-", "_")


def parse_amount(text: Column | str) -> Column:
    """A double when the text, surrounding blanks ignored, is a plain decimal
    number; null otherwise ('n/a', '', '1,234.50', 'USD 12.00')."""
    c = F.col(text) if isinstance(text, str) else text
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def name_part(name: Column | str, index: int) -> Column:
    """Piece ``index`` of a name split at each single space.

    'Jo van Dam' gives 'Jo', 'van'; one token gives a null second piece; a
    double space gives an empty piece.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.get(F.split(c, " "), index)


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values in ``columns``, as text with their lengths: it
    stands for the whole row where rows are only compared, nulls matching."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256))

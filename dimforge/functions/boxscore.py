"""Column functions for box-score text fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comment tokens: did not play, did not dress, not with team (case-sensitive substrings).
COMMENT_TOKENS = {"dnp": "DNP", "dnd": "DND", "nwt": "NWT"}

_NUMBER = r"^[0-9]+(\.[0-9]*)?$|^\.[0-9]+$"


def token_flag(col: str | Column, token: str) -> Column:
    """True when the text contains ``token``; NULL text gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.contains(token), F.lit(False))


def token_flags(col: str | Column, tokens: Mapping[str, str] = COMMENT_TOKENS) -> dict[str, Column]:
    return {name: token_flag(col, tok).alias(name) for name, tok in tokens.items()}


def _decimal_part(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def clock_minutes(col: str | Column) -> Column:
    """``"M:S"`` to ``M + S / 60``; text without ``:`` is whole minutes.

    Parts are decimal numbers with optional surrounding spaces; anything else is NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    has_colon = c.contains(":")
    minutes = _decimal_part(F.split_part(c, F.lit(":"), F.lit(1)))
    seconds = _decimal_part(F.split_part(c, F.lit(":"), F.lit(2)))
    extra_colon = F.size(F.split(c, ":")) > 2
    return (F.when(c.isNull(), None)
            .when(has_colon & ~extra_colon, minutes + seconds / F.lit(60.0))
            .when(~has_colon, _decimal_part(c)))

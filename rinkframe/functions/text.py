"""Text helpers that need Python's Unicode tables.

Spark has no Unicode normalisation or full case folding, so these are
vectorised pandas UDFs (Arrow batches, never row-at-a-time).  They run on
distinct names or on request rows, never on the play stream itself.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def canonical_name(text: str | None) -> str | None:
    """NFC, full case folding, runs of white space collapsed, ends trimmed."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


def folded_text(text: str | None) -> str | None:
    """NFD with combining marks removed, full case folding, white space
    collapsed and trimmed: the form used for name search."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.casefold().split())


@F.pandas_udf(StringType())
def canonical_name_udf(names: pd.Series) -> pd.Series:
    return names.map(canonical_name, na_action="ignore")


@F.pandas_udf(StringType())
def folded_text_udf(names: pd.Series) -> pd.Series:
    return names.map(folded_text, na_action="ignore")


def parse_int_arg(text: str | None) -> int | None:
    """Read a command-line argument as Python's ``int`` does after stripping
    white space: optional sign, digits of any script, single underscores
    between digits.  None when it is not an integer."""
    if text is None:
        return None
    try:
        return int(text.strip())
    except ValueError:
        return None


_BIGINT_MIN, _BIGINT_MAX = -(1 << 63), (1 << 63) - 1

REQUEST_CHECK = StructType([
    StructField("p_id", LongType()),
    StructField("season", StringType()),
])


@F.pandas_udf(REQUEST_CHECK)
def check_request_udf(player_args: pd.Series, season_args: pd.Series) -> pd.DataFrame:
    """Validate report arguments: both integers, the stripped season exactly
    eight characters long.  Both outputs are null for an invalid request."""
    ids, seasons = [], []
    for player_arg, season_arg in zip(player_args, season_args):
        player_arg = None if player_arg is None or player_arg is pd.NA else player_arg
        season_arg = None if season_arg is None or season_arg is pd.NA else season_arg
        player = parse_int_arg(player_arg)
        season = parse_int_arg(season_arg)
        ok = (
            player is not None and season is not None and len(season_arg.strip()) == 8
            and _BIGINT_MIN <= player <= _BIGINT_MAX
        )
        ids.append(player if ok else None)
        seasons.append(str(season) if ok else None)
    return pd.DataFrame({"p_id": pd.array(ids, dtype="Int64"), "season": seasons})

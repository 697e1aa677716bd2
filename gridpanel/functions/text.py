"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# Whole-cell tokens that stand for a missing answer in survey exports.
SENTINEL_TOKENS = (" ?", "? ", "?", "N/A", "n.a.", "-", "missing", ".")


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    Spark's ``trim`` removes only the space character, so tabs and no-break
    spaces would survive it.
    """
    return F.regexp_replace(c, _EDGE_SPACE, "")


def null_sentinels(c: Column, tokens: tuple[str, ...] = SENTINEL_TOKENS) -> Column:
    """NULL when the whole cell equals one of ``tokens`` (no trimming, case kept)."""
    return F.when(~c.isin(*tokens), c)


def is_sentinel(c: Column, tokens: tuple[str, ...] = SENTINEL_TOKENS) -> Column:
    """True when the whole cell equals a token; NULL cells give false."""
    return F.coalesce(c.isin(*tokens), F.lit(False))

"""Text clean-up and id expressions for article cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from card text: Unicode White_Space plus the four ASCII
# information separators (U+001C..U+001F), the same set as Python's str.strip().
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def strip_text(text: Column) -> Column:
    """Remove leading and trailing white space (tabs, newlines, no-break and
    other Unicode spaces); inner white space and case are kept."""
    return F.regexp_replace(text, _EDGE_WS, "")


def parse_reach(text: Column) -> Column:
    """A view count as BIGINT: an optional sign and ASCII digits after
    stripping; ``1.2K``, ``1,234``, empty text or an out-of-range number give NULL."""
    stripped = strip_text(text)
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast("bigint"))


def absolute_url(domain: str, href: Column) -> Column:
    """Site link made absolute by plain concatenation; NULL stays NULL."""
    return F.concat(F.lit(domain), href)


def news_id_from_url(url: Column) -> Column:
    """Stable article id: the first 32 hex digits of SHA-256 of the URL,
    laid out 8-4-4-4-12 like a UUID."""
    h = F.sha2(url, 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def encode_news_message(news_id: Column, news_url: Column) -> tuple[Column, Column]:
    """Message key and value bytes: the id, and JSON ``{news_id, news_url}``."""
    key = F.encode(news_id, "UTF-8")
    value = F.encode(F.to_json(F.struct(news_id.alias("news_id"), news_url.alias("news_url"))), "UTF-8")
    return key, value

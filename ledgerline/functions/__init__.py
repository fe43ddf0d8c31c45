"""Column expressions shared by the jobs: dates, text clean-up and ids."""

from ledgerline.functions.dates import (
    calendar_spine,
    day_start,
    freshness_cutoff,
    parse_iso_date,
    parse_timestamp,
    timestamp_literal,
    date_literal,
    utc_day,
)
from ledgerline.functions.text import (
    absolute_url,
    encode_news_message,
    news_id_from_url,
    parse_reach,
    strip_text,
)

__all__ = [
    "absolute_url",
    "calendar_spine",
    "date_literal",
    "day_start",
    "encode_news_message",
    "freshness_cutoff",
    "news_id_from_url",
    "parse_iso_date",
    "parse_reach",
    "parse_timestamp",
    "strip_text",
    "timestamp_literal",
    "utc_day",
]

"""Landed market-data responses: screener pages and asset-profile batches.

Bodies are JSON text of any size.  Keys that a body repeats do not cost it its
other content: the last value of a repeated key counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerline import schemas


def read_screener_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SCREENER_RESPONSES).parquet(path)


def read_profile_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PROFILE_RESPONSES).parquet(path)


_QUOTE = StructType([StructField(name, StringType()) for name in ("symbol", "longName", "shortName", "marketCap")])
_PAGE = StructType([StructField("start", LongType()), StructField("quotes", ArrayType(_QUOTE))])


def scan_screener_quotes(responses: DataFrame, screen_id: str) -> DataFrame:
    """One row per quote of a screen, in page order, with its provider rank.

    ``rank`` is the page's ``start`` plus the quote's 0-based place on the
    page.  Error strings, other screens and unparsable bodies give no rows;
    absent or null quote fields read as NULL.
    """
    body = F.from_json("body", StructType([StructField(screen_id, _PAGE)]))
    page = body.getField(screen_id)
    pages = responses.select(
        "response_id", "run_id", "fetched_at", page["start"].alias("start"), page["quotes"].alias("quotes")
    )
    quotes = pages.select(
        "response_id", "run_id", "fetched_at", "start", F.posexplode("quotes").alias("position", "quote")
    )
    return quotes.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "run_id",
        "fetched_at",
        (F.coalesce(F.col("start"), F.lit(0)) + F.col("position")).alias("rank"),
        "quote.symbol",
        "quote.longName",
        "quote.shortName",
        F.col("quote.marketCap").try_cast("decimal(38,6)").try_cast("bigint").alias("marketCap"),
    )


def scan_asset_profiles(responses: DataFrame) -> DataFrame:
    """One row per response and symbol with the raw start date and description.

    A profile object gives its ``startDate`` and ``description`` (NULL when
    absent or JSON null); a string value, the provider's error text, fills
    both.  Empty bodies give no rows.
    """
    entries = F.map_entries(F.from_json("body", "map<string, string>"))
    # As variants the values tell their types, except in a body that repeats a key within a profile.
    typed = F.map_entries(F.from_json("body", "map<string, variant>"))

    def last(entry: Column, place: Column) -> Column:
        return ~F.exists(F.slice(entries, place + 2, F.size(entries)), lambda later: later["key"] == entry["key"])

    def with_type(entry: Column, place: Column) -> Column:
        kind = F.schema_of_variant(F.get(typed, place)["value"])
        is_profile = F.coalesce(kind.startswith("OBJECT"), entry["value"].startswith("{"))
        return F.when(last(entry, place), F.struct(entry["key"].alias("symbol"), entry["value"].alias("text"), is_profile.alias("is_profile")))

    entries = responses.select("response_id", "run_id", "fetched_at", F.inline(F.array_compact(F.transform(entries, with_type))))
    # Objects keep their JSON text; a provider's error message is plain text.
    profile = F.from_json("text", "startDate string, description string")
    is_text = ~F.col("is_profile")
    return entries.select(
        "response_id",
        "symbol",
        "run_id",
        "fetched_at",
        F.when(is_text, F.col("text")).otherwise(profile["startDate"]).alias("startDate"),
        F.when(is_text, F.col("text")).otherwise(profile["description"]).alias("description"),
    )

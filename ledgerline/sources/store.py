"""Stored datasets read back: the news store, tables, the bar snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline import schemas
from ledgerline.functions.dates import utc_day

STORE_COLUMNS = (
    "_id",
    "news_url",
    "news_id",
    "news_source",
    "page_path",
    "news_collection_time",
    "title",
    "publish_time",
    "author_url",
    "author_name",
    "source_article_description",
    "reach",
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``; a missing path reads as an empty table."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


def scan_news_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored news documents with the article schema, every document kept.

    ``publish_time`` becomes its (UTC) day and absent fields read as NULL.
    Landed Parquet exports hold ``publish_time`` as a timestamp; documents
    written by the ingestion job hold it as a date.  A missing store reads as
    empty.
    """
    schema = schemas.NEWS_STORE if fmt == "parquet" else schemas.STORED_ARTICLE
    raw = read_or_empty(spark, path, schema, fmt)
    publish = raw["publish_time"]
    if raw.schema["publish_time"].dataType.typeName() == "timestamp":
        publish = utc_day(publish)
    return raw.withColumn("publish_time", publish).select(*STORE_COLUMNS)


def scan_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A whole stored table with its declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def scan_snapshot_csv(spark: SparkSession, path) -> DataFrame:
    """The rolling bar snapshot read back from CSV with the bar schema; empty
    fields read as NULL."""
    from ledgerline.sinks.tables import CSV_OPTIONS

    reader = spark.read.schema(schemas.DAILY_BARS).options(**CSV_OPTIONS)
    return reader.option("header", True).option("mode", "FAILFAST").csv(path)


# Reference SQL (DuckDB) of the stored news documents.
NEWS_STORE_SQL = """
SELECT _id, news_url, news_id, news_source, page_path, news_collection_time, title,
       CAST(timezone('UTC', publish_time) AS DATE) AS publish_time,
       author_url, author_name, source_article_description, reach
FROM news_store
"""

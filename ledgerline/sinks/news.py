"""News sinks: the document store and the keyed message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import MESSAGE_PARTITIONS
from ledgerline.functions.hashing import message_partition
from ledgerline.operators.news import encode_messages
from ledgerline.sinks.tables import append_new_keys


def write_news_documents(articles: DataFrame, store: str, fmt: str = "json") -> int:
    """Append articles to the document store, one document per URL not yet
    stored; returns how many were added.

    JSON documents leave out NULL fields (``ignoreNullFields``), as a document
    store would.  The append is key-checked on ``news_url``, so writing the
    same batch again adds nothing.
    """
    docs = articles.withColumn("_id", F.substring(F.sha2(F.col("news_url"), 256), 1, 24))
    return append_new_keys(docs, store, ["news_url"], fmt=fmt)


def publish_news_messages(articles: DataFrame, topic: str, fmt: str = "parquet",
                          partitions: int = MESSAGE_PARTITIONS, options: dict | None = None) -> int:
    """Publish one keyed message per article; returns how many.

    With ``fmt="kafka"`` the rows go to the Kafka topic named by ``topic``
    (its producer partitions by key).  Otherwise a file folder stands in for
    the topic: one subfolder per partition, chosen by the same hash of the key, each
    batch appended as new files.
    """
    messages = encode_messages(articles).select("key", "value")
    if fmt == "kafka":
        messages.write.format("kafka").options(**(options or {})).option("topic", topic).save()
        return messages.count()
    keyed = messages.withColumn("partition", message_partition(F.col("key"), partitions))
    keyed.write.mode("append").partitionBy("partition").format(fmt).save(topic)
    return keyed.count()


def read_news_messages(spark, topic: str, fmt: str = "parquet") -> DataFrame:
    """Messages of a file-backed topic, decoded: id, URL, key and value."""
    raw = spark.read.format(fmt).load(topic)
    value = F.from_json(F.decode("value", "UTF-8"), "news_id string, news_url string")
    return raw.select(
        value["news_id"].alias("news_id"), value["news_url"].alias("news_url"), "key", "value", "partition"
    )

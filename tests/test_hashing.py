"""Topic partitions of message keys."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.hashing import message_partition, murmur2
from ledgerline.operators.news import encode_messages
from ledgerline.sinks.news import publish_news_messages, read_news_messages


def plain_murmur2(data: bytes) -> int:
    low, factor = 0xFFFFFFFF, 0x5BD1E995
    state = 0x9747B28C ^ len(data)
    whole = len(data) - len(data) % 4
    for start in range(0, whole, 4):
        word = int.from_bytes(data[start : start + 4], "little") * factor & low
        state = (state * factor & low) ^ ((word ^ word >> 24) * factor & low)
    if data[whole:]:
        state = (state ^ int.from_bytes(data[whole:], "little")) * factor & low
    state = (state ^ state >> 13) * factor & low
    return state ^ state >> 15


def test_hash_of_all_key_lengths(spark):
    keys = [bytes((37 * k + n) % 256 for k in range(n)) for n in range(14)] + [b"\xff" * n for n in range(1, 9)] + ["é日".encode()]
    found = spark.createDataFrame([(k,) for k in keys], "key binary").select("key", murmur2(F.col("key"))).collect()
    assert {bytes(key): value for key, value in found} == {key: plain_murmur2(key) for key in keys}
    assert spark.createDataFrame([(None,)], "key binary").select(murmur2(F.col("key"))).first()[0] is None


@pytest.mark.parametrize(("digit", "partition"), [("1", 0), ("8", 1), ("2", 2)])
def test_known_partitions(spark, digit, partition):
    key = "-".join(digit * n for n in (8, 4, 4, 4, 12))
    assert spark.range(1).select(message_partition(F.encode(F.lit(key), "UTF-8"), 3)).first()[0] == partition


def test_sink_places_messages_by_key(spark, tmp_path):
    rows = [(f"{k:08d}-0000-0000-0000-000000000000", f"https://coinwire.example/{k}") for k in range(40)]
    articles = spark.createDataFrame(rows, "news_id string, news_url string")
    publish_news_messages(articles, str(tmp_path / "topic"))
    found = {r.news_id: (r.partition, bytes(r.key), r.news_url) for r in read_news_messages(spark, str(tmp_path / "topic")).collect()}
    assert found == {news_id: ((plain_murmur2(news_id.encode()) & 0x7FFFFFFF) % 3, news_id.encode(), url) for news_id, url in rows}
    assert encode_messages(articles).count() == len(rows)

"""Card splitting and field extraction on hand-written pages.

The pages below are made up for the tests; the domain is a placeholder.
"""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.operators.cards import explode_article_cards, extract_article_fields, split_cards
from ledgerline.plans.news import limit_page_batches

DOMAIN = "https://news.example.com"

CARD = """<article class="post-card-inline">
  <div><div>
    <a class="post-card-inline__title-link" href="/news/1"><span> Rates &amp; coins </span></a>
    <div>
      <time datetime="2024-01-29">Yesterday</time>
      <p class="post-card-inline__author">by <a href="/authors/desk"> News Desk </a></p>
    </div>
    <p class="post-card-inline__text"> A short summary. </p>
    <div class="post-card-inline__stats"><span> 1234 </span></div>
  </div></div>
</article>"""

PAGE = f"""<!DOCTYPE html><html><head><script>var t = '<article class="post-card-inline"><a class="post-card-inline__title-link" href="/news/fake">x</a></article>';</script></head>
<body><!-- <article class="post-card-inline"><a class="post-card-inline__title-link" href="/news/comment">c</a></article> -->
<ul>
<li>{CARD}</li>
<li><article class="x post-card-inline extra"><div><a class="post-card-inline__title-link">No href</a><br>
<time datetime="2024-1-5"></time><p class="post-card-inline__text">Line<br>two</p>
<div class="post-card-inline__stats">1.2K</div></div></article></li>
<li><article class="post-card-inline"><p class="post-card-inline__author">by nobody</p><time datetime="bad"></time>
<div class="post-card-inline__stats">1,234</div></article></li>
<li><article class="post-card-inline-wide"><a class="post-card-inline__title-link" href="/news/not-a-card">n</a></article></li>
</ul></body></html>"""


def test_split_cards_handles_scripts_comments_and_tokens():
    cards = split_cards(PAGE)
    assert len(cards) == 3
    assert cards[0]["card"] == CARD
    assert cards[0]["href"] == "/news/1"
    assert cards[0]["title_text"].strip() == "Rates & coins"
    assert cards[0]["author_text"].strip() == "News Desk"
    assert cards[1]["href"] is None and cards[1]["title_text"] == "No href"
    assert cards[1]["description"] == "Linetwo"
    assert cards[2]["author_href"] is None and cards[2]["author_text"] is None
    assert split_cards(None) == [] and split_cards("<html>blocked</html>") == []


def test_fields_of_cards(spark):
    pages = spark.createDataFrame(
        [(1, 10, "markets", 0, dt.datetime(2024, 1, 30, 1), PAGE), (2, 11, "nft", 0, dt.datetime(2024, 1, 30, 2), None)],
        "page_id long, crawl_id long, tag string, scroll int, fetched_at timestamp, html string",
    )
    cards = explode_article_cards(pages)
    rows = {r.position: r for r in extract_article_fields(cards, DOMAIN).collect()}
    assert sorted(rows) == [0, 1, 2]
    first = rows[0]
    assert first.news_url == f"{DOMAIN}/news/1"
    assert first.title == "Rates & coins"
    assert first.publish_time == dt.date(2024, 1, 29)
    assert first.author_url == f"{DOMAIN}/authors/desk" and first.author_name == "News Desk"
    assert first.source_article_description == " A short summary. "
    assert first.reach == 1234
    assert rows[1].news_url is None and rows[1].publish_time == dt.date(2024, 1, 5) and rows[1].reach is None
    assert rows[2].publish_time is None and rows[2].reach is None and rows[2].author_name is None


def test_slash_closes_no_open_tag():
    link = '<a class="post-card-inline__title-link" href="/x"/>Title</a>'
    cards = split_cards(f'<article class="post-card-inline"/><svg><a/><path/></svg>{link}<br/><script/>var a = "<b>";</script></article>')
    assert [(c["href"], c["title_text"]) for c in cards] == [("/x", "Title")]


def test_first_of_a_repeated_attribute_counts():
    card = '<article class="post-card-inline" class="other"><a class="post-card-inline__title-link" href="/first" href="/last">T</a></article>'
    assert [c["href"] for c in split_cards(card)] == ["/first"]


def test_parser_gets_few_pages_at_once(spark):
    """Pages of 1 MB each, made up for the test."""
    limit_page_batches(spark)
    pages = spark.range(20, numPartitions=1).select("id", F.repeat(F.lit("x"), 1 << 20).alias("html"))
    sizes = pages.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long").collect()
    assert max(r["size"] for r in sizes) <= 6 << 20

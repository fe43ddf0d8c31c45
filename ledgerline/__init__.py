"""Spark jobs for digital-asset prices and news.

The package turns landed provider data into analytics tables:

* ``sources``   read landed tables (bars, screener and profile responses,
  listing pages, the news store) with explicit schemas;
* ``functions`` column expressions shared by the jobs (dates, text, ids);
* ``operators`` DataFrame -> DataFrame steps: universe building, screens,
  the 15 technical indicators, article-card extraction and news filters;
* ``sinks``     table, snapshot, document and message writers;
* ``plans``     the end-to-end jobs (universe refresh, backfill, daily update,
  news ingestion) and their runners over a folder of landed tables;
* ``streaming`` Structured Streaming versions of the feature and news jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]

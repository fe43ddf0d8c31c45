"""Keep the feature table current from bar fetches arriving as a stream.

A batch compares its bars with those known before.  Of several rows of a day the bar of
the newest fetch counts (as in :func:`ledgerline.sources.bars.clean_daily_bars`, so the
order of batches doesn't matter).  A symbol's feature rows are written anew from its first
changed day on; they go on from smoother values stored shortly before that day, so neither
its earlier history nor other symbols are computed again.  Late or revised bars end up
reflected as if every row had arrived at once.

Three logs hold the state, each a folder of Parquet parts that batches only add to:

* ``indicators``: the complete feature rows that a batch made new,
* ``starts``: the day from which on a batch wrote a symbol anew.  A reader leaves out the
  older rows from that day on, which takes no shuffle of the feature rows,
* ``bars``: newer fetches of days whose prices and volume they left as they were.

Progress lives in the stream's checkpoint.  A batch counts once its parts are named in a
commit file, so one that is repeated after a failure changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from ledgerline import schemas
from ledgerline.config import SNAPSHOT_BARS
from ledgerline.functions.dates import utc_day
from ledgerline.operators.indicators import (
    ALL_INDICATORS,
    BAR_COLUMNS,
    CARRIED,
    DEFAULT_PARAMS,
    INNER_SMOOTHERS,
    IndicatorParams,
    continue_indicators,
    earlier_bars,
    rename_features,
)
from ledgerline.operators.screens import last_n_bars
from ledgerline.sinks.tables import add_commit, read_commit
from ledgerline.sources.bars import REQUIRED_VALUES

#: What tells the newer of two fetched bars, the times in microseconds.
ORDER_FIELDS = ("fetched_at", "fetch_id", "bar_time")
_BAR_FIELDS = (*ORDER_FIELDS, *REQUIRED_VALUES, "adjclose")

_KEY = [schemas.PRICE_BARS["symbol"], StructField("date", DateType())]
_BATCH = StructField("batch", LongType())
_BARS = [*[StructField(n, LongType()) for n in ORDER_FIELDS], *[StructField(n, DoubleType()) for n in _BAR_FIELDS[len(ORDER_FIELDS):]]]
LOGS = {
    "indicators": StructType([*_KEY, *_BARS, *[StructField(n, DoubleType()) for n in (*ALL_INDICATORS, *INNER_SMOOTHERS)], _BATCH]),
    "starts": StructType([_KEY[0], StructField("since", DateType()), _BATCH]),
    "bars": StructType([*_KEY, *_BARS, _BATCH]),
}


def complete_bars(raw: DataFrame) -> DataFrame:
    """Symbol, day and ``bar`` of each landed row that has all prices and the volume.  Of a
    day's bars the greatest is the one to trust."""
    complete = raw.where(F.greatest(*[(F.col(c).isNull() | F.isnan(c)).cast("int") for c in REQUIRED_VALUES]) == 0)
    return complete.select(
        "symbol",
        utc_day(F.col("date")).alias("date"),
        F.struct(
            F.unix_micros("fetched_at").alias("fetched_at"), "fetch_id", F.unix_micros("date").alias("bar_time"),
            *REQUIRED_VALUES, F.when(~F.isnan("adjclose"), F.col("adjclose")).alias("adjclose"),
        ).alias("bar"),
    )


def _differs(bar: str, earlier: str) -> Column:
    """Whether a day's bar has other prices or another volume than before, or had none."""
    was, now = (F.struct(*[F.col(f"{x}.{c}") for c in REQUIRED_VALUES]) for x in (earlier, bar))
    return F.col(earlier).isNull() | ~was.eqNullSafe(now)


class FeatureStream:
    """State and batch logic of the streaming feature job."""

    def __init__(self, spark: SparkSession, state_root: str, params: IndicatorParams = DEFAULT_PARAMS):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.params = params

    def _parts(self) -> list[str]:
        """Committed parts of all logs, oldest first, as ``<log>/batch=<number>/<part>``."""
        return read_commit(self.spark, f"{self.root}/commits") or []

    def _read(self, log: str, parts: list[str] | None = None) -> DataFrame:
        paths = [f"{self.root}/{part}" for part in (self._parts() if parts is None else parts) if part.startswith(f"{log}/")]
        if not paths:
            return self.spark.createDataFrame([], LOGS[log])
        return self.spark.read.schema(LOGS[log]).option("basePath", f"{self.root}/{log}").parquet(*paths)

    def _write(self, log: str, rows: DataFrame, batch_id: int) -> str:
        part = f"{log}/batch={batch_id}/{uuid.uuid4().hex}"
        rows.write.option("compression", "zstd").parquet(f"{self.root}/{part}")
        return part

    def _rows(self, until: int | None = None) -> DataFrame:
        """The feature rows that count, now or after batch ``until``: those that no later
        batch has written anew."""
        rows, starts = self._read("indicators"), self._read("starts")
        if until is not None:
            rows, starts = (log.where(F.col("batch") <= until) for log in (rows, starts))
        later = Window.partitionBy("symbol").orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
        replaced = starts.select("symbol", "batch", F.min("since").over(later).alias("replaced")).where("replaced IS NOT NULL")
        return rows.join(replaced, ["symbol", "batch"], "left").where("replaced IS NULL OR date < replaced").drop("replaced")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last_batch():
            return
        before = self._parts()
        bar = F.struct(*_BAR_FIELDS)
        none_carried = F.lit(None).cast(StructType([StructField(n, DoubleType()) for n in CARRIED])).alias("carried")
        bars = complete_bars(batch).select("symbol", "date", "bar", F.when(F.lit(False), F.col("bar")).alias("earlier"), none_carried)
        if before:
            known = self._rows().select(
                "symbol", "date", bar.alias("bar"), bar.alias("earlier"),
                F.when(F.col("smoothed_gain").isNotNull(), F.struct(*CARRIED)).alias("carried"),
            )
            fetched_again = self._read("bars").select("symbol", "date", bar.alias("bar"), bar.alias("earlier"), none_carried)
            # One row per symbol, so that only the history of these symbols is moved.
            arrived = F.broadcast(batch.select("symbol").distinct())
            bars = bars.unionByName(known.unionByName(fetched_again).join(arrived, "symbol", "left_semi"))
        # All that follows goes by symbol, so the rows move once.
        days = bars.repartition("symbol").groupBy("symbol", "date").agg(*[F.max(c).alias(c) for c in ("bar", "earlier", "carried")])
        of_symbol = Window.partitionBy("symbol")
        since = F.min(F.when(_differs("bar", "earlier"), F.col("date"))).over(of_symbol)
        days = days.withColumn("since", since).where(F.col("since").isNotNull())
        days = days.withColumn("is_new", F.col("date") >= F.col("since"))
        back = F.sum((~F.col("is_new")).cast("int")).over(of_symbol.orderBy(F.desc("date")))
        needed = days.withColumn("back", back).where(F.col("is_new") | (F.col("back") <= earlier_bars(self.params)))
        changed = needed.select("symbol", "date", *[F.col(f"bar.{c}").alias(c) for c in _BAR_FIELDS], "is_new",
                                *[F.col(f"carried.{c}").alias(c) for c in CARRIED])
        parts = [self._write("indicators", continue_indicators(changed, self.params), batch_id)]
        starts = self._read("indicators", parts).groupBy("symbol").agg(F.min("date").alias("since"))
        parts.append(self._write("starts", starts, batch_id))
        if before:
            starts = self._read("starts", parts).select("symbol", "since")
            unchanged = complete_bars(batch).join(starts, "symbol", "left").where("since IS NULL OR date < since")
            newest = unchanged.groupBy("symbol", "date").agg(F.max("bar").alias("bar")).select("symbol", "date", "bar.*")
            parts.append(self._write("bars", newest, batch_id))
        add_commit(self.spark, f"{self.root}/commits", "\n".join(before + parts) + "\n")

    def last_batch(self) -> int:
        """Number of the newest stored batch; -1 before the first."""
        parts = self._parts()
        return int(parts[-1].split("/")[1].removeprefix("batch=")) if parts else -1

    def _with_newest_adjclose(self, rows: DataFrame) -> DataFrame:
        """The rows with the adjusted close of a newer fetch that changed nothing else."""
        if not any(part.startswith("bars/") for part in self._parts()):
            return rows
        newest = self._read("bars").groupBy("symbol", "date").agg(F.max(F.struct(*ORDER_FIELDS, "adjclose")).alias("again"))
        order = (F.struct(*[F.col(f"{prefix}{c}") for c in ORDER_FIELDS]) for prefix in ("again.", ""))
        is_newer = F.col("again").isNotNull() & (next(order) > next(order))
        adjclose = F.when(is_newer, F.col("again.adjclose")).otherwise(F.col("adjclose"))
        return rows.join(newest, ["symbol", "date"], "left").withColumn("adjclose", adjclose)

    def features(self) -> DataFrame:
        """The feature table, one row per ticker and date."""
        return _feature_rows(self._with_newest_adjclose(self._rows()))

    def snapshot(self) -> DataFrame:
        """The last 30 bars of every symbol."""
        return last_n_bars(self._with_newest_adjclose(self._rows()).select("symbol", "date", *BAR_COLUMNS), SNAPSHOT_BARS)

    def corrections(self, after_batch: int) -> DataFrame:
        """Feature rows that later batches corrected: for each ticker all from its first
        revised day on, with ``revised`` set on the revised days themselves.

        A day is revised if its prices or volume have changed since ``after_batch``, or
        if it has come to have a bar, and the ticker had a bar on it or later by then."""
        starts = self._read("starts").where(F.col("batch") > after_batch).groupBy("symbol").agg(F.min("since").alias("since"))
        known = self._rows(after_batch)
        latest = known.groupBy("symbol").agg(F.max("date").alias("latest"))
        earlier = known.join(starts, "symbol").where("date >= since").select("symbol", "date", F.struct(*REQUIRED_VALUES).alias("earlier"))
        rows = self._rows().where(F.col("batch") > after_batch).withColumn("bar", F.struct(*REQUIRED_VALUES))
        days = rows.join(earlier, ["symbol", "date"], "left").join(latest, "symbol", "left")
        revised = F.coalesce((F.col("date") <= F.col("latest")) & _differs("bar", "earlier"), F.lit(False))
        days = days.withColumn("revised", revised)
        first = F.min(F.when(F.col("revised"), F.col("date"))).over(Window.partitionBy("symbol"))
        corrected = days.withColumn("first", first).where(F.col("date") >= F.col("first"))
        return _feature_rows(self._with_newest_adjclose(corrected), "revised")


def _feature_rows(days: DataFrame, *more: str) -> DataFrame:
    return rename_features(days.select("symbol", "date", *BAR_COLUMNS, *ALL_INDICATORS, *more))


def start_feature_stream(spark: SparkSession, source_dir: str, state_root: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over landed bar files in ``source_dir``; returns the
    running query and the :class:`FeatureStream` holding its state."""
    job = FeatureStream(spark, f"{state_root}/state")
    reader = spark.readStream.schema(schemas.PRICE_BARS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(job.process).option(
        "checkpointLocation", f"{state_root}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), job


def run_feature_stream(spark: SparkSession, source: str, state_root: str) -> DataFrame:
    """Run the stream over ``source`` (a folder, or one landed file) until all
    data is processed and return the feature table it maintains."""
    directory, glob = _split_source(spark, source)
    query, job = start_feature_stream(spark, directory, state_root, glob)
    query.awaitTermination()
    return job.features()


def _split_source(spark: SparkSession, source: str) -> tuple[str, str | None]:
    from ledgerline.sinks.tables import _fs

    fs, p, _ = _fs(spark, source)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return source.rsplit("/", 1)[0], source.rsplit("/", 1)[1]
    return source, None

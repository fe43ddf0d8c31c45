"""Table writers with safe replacement and key-checked appends.

A stored table is a folder of immutable parts plus numbered commit files in
``<table>/_MANIFEST``; the newest commit lists the parts readers use.  A write
adds a new part beside the others and then publishes the next commit with one
rename, so a failed or interrupted write leaves the previous content readable,
readers never see a half-written table, and nothing is deleted.  Overwriting points the manifest at the new part
only; appending adds the new part to the list, so no stored row is copied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "_MANIFEST"

# Text formats keep full precision: microsecond timestamps with their offset.
TEXT_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

# Text comes back as it was written: outer spaces, quotes and line breaks included.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
}


class CommitConflict(RuntimeError):
    """Another writer published a commit first."""


def _options(fmt: str) -> dict:
    if fmt == "csv":
        return {"header": "true", **CSV_OPTIONS, **TEXT_FORMAT_OPTIONS}
    if fmt == "json":
        return dict(TEXT_FORMAT_OPTIONS)
    return {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _read_lines(spark: SparkSession, path: str) -> list[str] | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            if line.strip():
                lines.append(line.strip())
            line = reader.readLine()
        return lines
    finally:
        stream.close()


def _latest_commit(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Highest-numbered commit file in ``folder``, as (number, path)."""
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.endswith(".commit") and name[:-7].isdigit():
            n = int(name[:-7])
            if best is None or n > best[0]:
                best = (n, status.getPath().toString())
    return best


def read_commit(spark: SparkSession, folder: str) -> list[str] | None:
    """Lines of the newest commit in ``folder``, or None before the first."""
    latest = _latest_commit(spark, folder)
    return None if latest is None else _read_lines(spark, latest[1])


def last_commit(spark: SparkSession, folder: str) -> int:
    """Number of the newest commit in ``folder``, -1 before the first."""
    latest = _latest_commit(spark, folder)
    return -1 if latest is None else latest[0]


def add_commit(spark: SparkSession, folder: str, text: str, after: int | None = None) -> None:
    """Publish a new commit: write a uniquely named file, then rename it to
    the next commit number.  Nothing is overwritten or deleted.  With ``after``, the
    commit follows that one, or fails if another writer was faster."""
    number = (last_commit(spark, folder) if after is None else after) + 1
    fs, _, jvm = _fs(spark, folder)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{number:020d}.commit")
    if fs.exists(target) or not fs.rename(tmp, target):
        raise CommitConflict(f"commit {number} of {folder} exists")


def table_parts(spark: SparkSession, table: str) -> list[str] | None:
    """Folders of the committed parts of a table, or None if never written."""
    names = read_commit(spark, f"{table.rstrip('/')}/{MANIFEST}")
    return None if names is None else [f"{table.rstrip('/')}/{n}" for n in names]


def _new_part(table: str) -> tuple[str, str]:
    name = f"part-{uuid.uuid4().hex}"
    return name, f"{table.rstrip('/')}/{name}"


def read_table(spark: SparkSession, table: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """The committed content of a stored table; a table never written reads
    as empty when ``schema`` is given."""
    parts = table_parts(spark, table)
    if parts is None:
        if schema is None:
            raise FileNotFoundError(table)
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).options(**_options(fmt))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(parts)


def overwrite_table(df: DataFrame, table: str, fmt: str = "parquet") -> int:
    """Replace a table's whole content with ``df``; returns the rows written."""
    spark = df.sparkSession
    name, path = _new_part(table)
    df.write.mode("errorifexists").format(fmt).options(**_options(fmt)).save(path)
    add_commit(spark, f"{table.rstrip('/')}/{MANIFEST}", name + "\n")
    return spark.read.format(fmt).options(**_options(fmt)).load(path).count()


def append_new_keys(df: DataFrame, table: str, keys: list[str], fmt: str = "parquet") -> int:
    """Append the rows of ``df`` whose key is not stored yet; returns how many.

    Rows already stored are never changed or repeated, and running the same
    append twice adds nothing the second time.  The stored keys feed an anti
    join; only the new rows are written.  If another writer commits meanwhile, its
    rows stay and the append starts over against them.
    """
    spark = df.sparkSession
    manifest = f"{table.rstrip('/')}/{MANIFEST}"
    while True:
        before = last_commit(spark, manifest)
        parts = table_parts(spark, table) or []
        fresh = df.dropDuplicates(keys)
        if parts:
            stored = spark.read.format(fmt).options(**_options(fmt)).schema(df.schema).load(parts)
            fresh = fresh.join(stored.select(*keys), keys, "left_anti")
        name, path = _new_part(table)
        fresh.write.mode("errorifexists").format(fmt).options(**_options(fmt)).save(path)
        added = spark.read.format(fmt).options(**_options(fmt)).schema(df.schema).load(path).count()
        names = [p.rsplit("/", 1)[1] for p in parts] + [name]
        try:
            add_commit(spark, manifest, "\n".join(names) + "\n", after=before)
            return added
        except CommitConflict:
            continue


def write_snapshot_csv(snapshot: DataFrame, table: str) -> int:
    """Replace the rolling bar snapshot: CSV with a header and ISO dates."""
    out = snapshot.select(
        "symbol", F.date_format("date", "yyyy-MM-dd").alias("date"),
        "open", "high", "low", "close", "adjclose", "volume",
    )
    return overwrite_table(out, table, fmt="csv")


def read_snapshot_csv(spark: SparkSession, table: str) -> DataFrame:
    """The committed snapshot with the bar schema."""
    from ledgerline.sources.store import scan_snapshot_csv

    parts = table_parts(spark, table)
    if parts is None:
        from ledgerline import schemas

        return spark.createDataFrame([], schemas.DAILY_BARS)
    return scan_snapshot_csv(spark, parts)

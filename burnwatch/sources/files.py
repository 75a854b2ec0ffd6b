"""Survey exports as CSV files, JSON-lines hand-off files and the training-input fallback."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from burnwatch.functions.payload import allow_repeated_keys, payload_json

# Options that make a CSV round trip exact: RFC 4180 quote doubling, no trimming of
# surrounding blanks, microsecond timestamps, and NULL written as \N so that it stays
# distinct from empty text (written as "").
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def map_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """``df`` with ``pattern`` replaced in every text column."""
    quoted = {f.name: F.col("`" + f.name.replace("`", "``") + "`") for f in df.schema.fields}
    return df.select([F.regexp_replace(quoted[f.name], pattern, replacement).alias(f.name)
                      if isinstance(f.dataType, StringType) else quoted[f.name]
                      for f in df.schema.fields])


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """One CSV export (file or folder) with its header; types inferred unless ``schema``
    is given. Multi-line quoted fields are allowed."""
    r = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    r = r.schema(schema) if schema is not None else r.option("inferSchema", "true")
    return map_text(r.csv(path), r"^\\(\\+N)\z", "$1")


def scan_csv_as(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """One CSV export with the columns that its header names: those in ``types`` in the type
    given there, others as text. A value that does not fit its type is NULL."""
    names = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path).columns
    quoted = ["`" + n.replace("`", "``") + "`" for n in names]
    return scan_csv(spark, path, ", ".join(
        f"{q} {types.get(n, 'string')}" for n, q in zip(names, quoted)))


FILE, LINE = "_file", "_line"
HEADERS_AT_ONCE = 32
# A line that is a whole CSV record: every quote that opens a field also closes it.
_FIELD = r'(?:[^",]*+|"(?:[^"]++|"")*+")'
WHOLE_RECORD = rf"^(?=.*\S){_FIELD}(?:,{_FIELD})*+$"


def first_lines(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The first line of each file, by its path without scheme and host, where that line is a
    whole CSV record. One job reads all files."""
    lines = spark.read.text(paths).select(
        "value", F.monotonically_increasing_id().alias("place"), F.col("_metadata.file_path").alias(FILE),
        F.col("_metadata.file_block_start").alias("start"))
    first = (lines.where("start = 0").groupBy(FILE).agg(F.min_by("value", "place").alias("line"))
             .where(F.col("line").rlike(WHOLE_RECORD)))
    return {_below_host(unquote(r[FILE])): r["line"] for r in first.collect()}


def _below_host(path: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)


def scan_csv_by_header(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """``columns`` as text from CSV files that each have a header of their own, plus ``_file``,
    the path, and ``_line``, which rises from line to line of a file.

    Columns are matched by name: a file may hold them in any order, lack some (NULL) or have
    others (ignored). Files with equal first lines have equal headers, so one header of each kind
    is parsed; files with equal headers are then read together. Repeated names in a header raise
    an error.
    """
    options = {**CSV_OPTIONS, "multiLine": "true"}

    def header(path: str) -> tuple:
        row = spark.read.options(**{**options, "header": "false"}).csv(path).first()
        return tuple(row or ())

    # A file whose first line tells too little is a kind of its own.
    kinds, lines = defaultdict(list), first_lines(spark, paths) if paths else {}
    for path in paths:
        line = lines.get(_below_host(path))
        kinds[("path", path) if line is None else ("line", line)].append(path)
    alike = defaultdict(list)
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for group, names in zip(kinds.values(), pool.map(header, [g[0] for g in kinds.values()])):
            if len(set(names)) < len(names):
                raise ValueError(f"a column comes twice in {group[0]}")
            alike[names].extend(group)
    found = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns)
                                  + f", {FILE} string, {LINE} long")
    for names, group in alike.items():
        if not names:
            continue
        schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
        lines = map_text(spark.read.options(**options).schema(schema).csv(group)
                         .select("*", F.col("_metadata.file_path").alias(FILE)), r"^\\(\\+N)\z", "$1")
        # A file with quoted line breaks is read by one task, in order.
        found = found.unionByName(lines.select(
            *[F.col(f"c{names.index(c)}").alias(c) if c in names else
              F.lit(None).cast("string").alias(c) for c in columns],
            FILE, F.monotonically_increasing_id().alias(LINE)))
    return found


def readable(df_factory) -> DataFrame | None:
    """The DataFrame from ``df_factory()``, or None when its source is missing or unreadable."""
    try:
        df = df_factory()
        df.schema  # resolves the source
        return df
    except (PySparkException, Py4JJavaError, OSError):
        return None


def scan_with_fallback(spark: SparkSession, sources, schema: StructType) -> DataFrame:
    """The first source that exists and can be read, else an empty frame of ``schema``.

    ``sources`` is a sequence of zero-argument callables returning DataFrames.
    """
    for make in sources:
        df = readable(make)
        if df is not None:
            return df
    return spark.createDataFrame([], schema)


def scan_jsonl_tolerant(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines as (``line`` text, ``value`` VARIANT); a line that is not one JSON value keeps
    its text with a NULL value, so no line is lost."""
    allow_repeated_keys(spark)
    t = spark.read.text(path).withColumnRenamed("value", "line")
    return t.select("line", payload_json(F.col("line")).alias("value"))

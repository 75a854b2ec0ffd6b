"""CSV folders and JSON-lines folders."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, functions as F

from burnwatch.sources.files import CSV_OPTIONS, map_text


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A folder of CSV parts with a header and no index column; the options make text with
    commas, quotes, accents or surrounding blanks, NULL vs empty text, and microsecond
    timestamps survive a read with the same options."""
    # Text that reads like the NULL marker gets one more backslash, which scan_csv takes off.
    df = map_text(df, r"^(\\+N)\z", r"\\$1")
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_jsonl(df: DataFrame, path: str, line: str = "line", mode: str = "overwrite") -> None:
    """One UTF-8 JSON value per line, written as given in column ``line``."""
    df.select(F.col(line).alias("value")).write.mode(mode).text(path)


def write_csv_files(df: DataFrame, folder: str, name: str, order: list[str] = ()) -> None:
    """One CSV file for each value of column ``name``, called so below ``folder``, with the other
    columns and the rows by ``order``. A name may hold sub-folders.

    All files are written by one job, each by one task, and get their names when all are
    complete; an existing file is replaced.
    """
    staged = f"{folder.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    rows = map_text(df, r"^(\\+N)\z", r"\\$1").withColumn("_name", F.col(name)).drop(name)
    (rows.repartition("_name").sortWithinPartitions("_name", *order)
     .write.partitionBy("_name").options(**CSV_OPTIONS).csv(staged))
    path = df.sparkSession._jvm.org.apache.hadoop.fs.Path
    fs = path(staged).getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    for written in fs.globStatus(path(f"{staged}/_name=*/*.csv")) or []:
        source = written.getPath()
        target = path(f"{folder.rstrip('/')}/{unquote(source.getParent().getName()[len('_name='):])}")
        fs.mkdirs(target.getParent())
        if fs.exists(target):
            fs.delete(target, False)
        if not fs.rename(source, target):
            raise OSError(f"could not name {target}")
    fs.delete(path(staged), True)

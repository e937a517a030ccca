"""Text files with exact names that the rows carry."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_named(df: DataFrame, name: Column, text: Column, out_dir: str, folders: bool = False) -> None:
    """Write each row's ``text`` as a line of the file ``out_dir/<name>``, or, with ``folders``,
    of some file in that folder.

    The lines are first written apart, all names in one pass, and the finished files are
    then moved to their names, so no reader sees half a file. A name with very many
    lines is written by several tasks: its further files, and those of later runs
    into the same folder, are called ``<stem>.part2.<suffix>`` and so on.
    """
    spark = df.sparkSession
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
    rows = df.select(name.alias("name"), text.alias("value")).hint("rebalance", F.col("name"))
    rows.write.partitionBy("name").text(staging)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(staging).getFileSystem(spark._jsc.hadoopConfiguration())
    for folder in files.listStatus(path(staging)):
        if not folder.isDirectory():
            continue
        target = f"{out_dir}/{unquote(folder.getPath().getName().partition('=')[2])}"
        files.mkdirs(path(target if folders else target.rpartition("/")[0]))
        parts = sorted((part.getPath().getName() for part in files.listStatus(folder.getPath())))
        number = 1
        for part in parts:
            if not part.startswith("part-"):
                continue
            new = f"{target}/{part}" if folders else target
            while not folders and files.exists(path(new)):
                number += 1
                new = part_name(target, number)
            if not files.rename(path(folder.getPath(), part), path(new)):
                raise OSError(f"cannot move {part} to {new}")
    files.delete(path(staging), True)


def part_name(name: str, number: int) -> str:
    """``logs/00.jsonl`` becomes ``logs/00.part2.jsonl``."""
    folder, slash, last = name.rpartition("/")
    stem, dot, suffix = last.rpartition(".")
    return f"{folder}{slash}{stem or suffix}.part{number}{dot if stem else ''}{suffix if stem else ''}"


def written_name(levels: int) -> Column:
    """The name (its last ``levels`` parts) that a row read back from such files was written under."""
    return F.regexp_replace(F.substring_index(F.col("_metadata.file_path"), "/", -levels), r"\.part\d+(?=(\.[^./]*)?$)", "")

"""A stored copy of a source table that follows the source's changes.

Each run writes only the rows that are new or changed since the run before, as a folder
of its own, and then its position. Every WHOLE_EVERY runs a folder holds the whole copy, so
reading puts together a bounded number of folders. A run that failed before its position was
written is simply run again and replaces its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .incremental import as_utc

WHOLE_EVERY = 20


def last_run(spark: SparkSession, store: str) -> tuple[int, dt.datetime | None]:
    """Number and time (UTC) of the last finished run; 0 and None if there is none."""
    try:
        runs = spark.read.parquet(f"{store}/runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    run, micros = runs.agg(F.max("run"), F.max(F.unix_micros("at"))).first()
    return run, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The state of each row that the latest run brought, with the run that added it."""
    columns = [F.col(name) for name in rows.columns if name not in (*keys, "first_run", "last_run")]
    merged = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "last_run").alias("__row"), F.min("first_run").alias("first_run"),
                                     F.max("last_run").alias("last_run"))
    return merged.select(*keys, "__row.*", "first_run", "last_run")


def stored_rows(spark: SparkSession, store: str, run: int) -> DataFrame:
    first = max(1, run - run % WHOLE_EVERY)
    return spark.read.parquet(*[f"{store}/rows/{i}" for i in range(first, run + 1)])


def read_copy(spark: SparkSession, store: str, keys: list[str]) -> DataFrame:
    """The copy after its last finished run, one row per key, with ``first_run`` and ``last_run``."""
    run, _ = last_run(spark, store)
    if not run:
        raise ValueError(f"no run has finished in {store}")
    return newest(stored_rows(spark, store, run), keys)


def follow(source: DataFrame, keys: list[str], changed: str, at: dt.datetime, store: str) -> bool:
    """Bring the rows that changed after the last run's time, up to ``at``, into the copy.

    ``changed`` holds the time of a row's last change; its creation is one. The source must
    have all changes up to ``at``, so choose a time that open transactions cannot reach back
    to. Deleted rows are not noticed. Returns False, and writes nothing, where ``at`` is not after the last run's time.
    """
    spark, at = source.sparkSession, as_utc(at)
    run, since = last_run(spark, store)
    if since is not None and at <= since:
        return False
    rows = source.filter(F.col(changed) <= F.lit(at))
    if since is not None:
        rows = rows.filter(F.col(changed) > F.lit(since))
    run += 1
    rows = rows.withColumns({"first_run": F.lit(run), "last_run": F.lit(run)})
    if run % WHOLE_EVERY == 0:
        rows = newest(stored_rows(spark, store, run - 1).unionByName(rows), keys)
    rows.write.mode("overwrite").parquet(f"{store}/rows/{run}")
    spark.createDataFrame([(at,)], "at timestamp").write.mode("overwrite").parquet(f"{store}/runs/run={run}")
    return True

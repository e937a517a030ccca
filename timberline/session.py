"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def prepare(spark: SparkSession, case_sensitive: bool = False) -> SparkSession:
    """Set the session options every job assumes.

    Times are instants rendered and bucketed in UTC. Of a key that a JSON object
    repeats, the last value counts. Adaptive execution re-plans joins and shuffle
    partition counts at run time. Jobs whose output has names that differ only by
    case (a slow-query log's ``Host`` beside the agent's ``host``) switch on
    case-sensitive names, which stay on for whoever writes the output; the next job
    that prepares the session sets what it needs itself.
    """
    spark.conf.set("spark.sql.caseSensitive", str(case_sensitive).lower())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's written output, under the shared checkpoint
    folder the cluster names (``spark.checkpoint.dir``).

    Only a local-mode session without that setting gets a folder of the local
    machine, because there the machine is the whole cluster.
    """
    import os
    import tempfile
    import uuid

    root = checkpoint_root(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        return tempfile.mkdtemp(prefix=f"timberline-{job}-")
    return f"{root.rstrip('/')}/timberline/{job}/{uuid.uuid4().hex}"


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark resolves it. Tasks that write files
    themselves need it, because without a scheme they would use their own disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder for ``DataFrame.checkpoint``: the one the cluster
    names, or (only in local mode, where the machine is the cluster) a fresh
    local folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        import tempfile
        root = tempfile.mkdtemp(prefix="timberline-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()

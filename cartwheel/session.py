"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast conversion by measured size, partition coalescing and skew-join
# splitting) and strict ANSI casts so that bad input fails instead of turning
# into nulls.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session(master: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above on ``master``, or wherever spark-submit points."""
    builder = SparkSession.builder.appName("cartwheel")
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session for development and tests."""
    return session(f"local[{cores}]",
                   {"spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})})


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store tables or cut lineage write below this folder, which on a
    cluster is shared storage visible to every executor.  It is read from the
    session; the caller (a deployment or a test) is responsible for setting it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(e.g. an object-store prefix) before running jobs that store tables")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/cartwheel/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, job: str = "shared-tables") -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored copy.

    The files survive the loss of the executors that computed them, a table used
    by many later steps is not recomputed from the raw logs each time, and each
    step reads only the columns and rows it needs.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SHARED_GRAPH_TABLES = ("product_vertices", "product_categories", "purchase_edges",
                       "interaction_edges")


def checkpoint_edges(name: str, df: DataFrame) -> DataFrame:
    """Checkpoint the graph tables that many later steps read; pass the rest through."""
    return cut_lineage(df) if name in SHARED_GRAPH_TABLES else df


def checkpoint_purchases(name: str, df: DataFrame) -> DataFrame:
    """Checkpoint only the purchase edges, which block sizing reads in a separate action."""
    return cut_lineage(df) if name == "purchase_edges" else df

"""Columnar storage of the graph tables: one Parquet folder per table under a root."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.graph import Graph


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str) -> None:
    df.write.mode("overwrite").parquet(table_dir(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_dir(root, name))


def row_counts(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """(table_name, row_count) of stored tables, counted from the stored files."""
    counts = [read_table(spark, root, n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, counts)


def write_graph_tables(g: Graph, root: str, names: list[str] | None = None) -> DataFrame:
    """Store graph tables under ``root``, in dependency order, and report their row counts.

    Tables are written one after another (catalog, purchases, interactions,
    similarity); any failure raises before the report exists, so a partial
    graph is never reported as complete.
    """
    names = names or Graph.table_names()
    spark = g.purchase_edges.sparkSession
    for name in names:
        write_table(getattr(g, name), root, name)
    return row_counts(spark, root, names)


def read_graph_tables(spark: SparkSession, root: str) -> Graph:
    return Graph(**{name: read_table(spark, root, name) for name in Graph.table_names()})


def storing(root: str):
    """A ``materialize`` step for :func:`cartwheel.operators.graph.build_graph`.

    Each table is written under ``root`` as soon as it is built and later
    stages read the stored copy, so the build proceeds catalog, purchases,
    interactions, similarity, and the stored tables cut the lineage.
    """

    def store(name: str, df: DataFrame) -> DataFrame:
        write_table(df, root, name)
        return read_table(df.sparkSession, root, name)

    return store

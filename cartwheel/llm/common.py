"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import new_run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Steps that read a table several times use this instead of a cache: the
    files outlive lost executors, and readers can prune columns.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a large intermediate table that is removed afterwards.

    What is made of it must be stored before the block ends.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, job)
    df.write.parquet(folder)
    yield spark.read.schema(df.schema).parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text, so that what is made of them stays small."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        first, held = 0, 0
        for i, length in enumerate(lengths.tolist()):
            if held and held + length > size:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += length
        if batch.num_rows:
            yield batch.slice(first)

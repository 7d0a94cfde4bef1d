"""Helpers shared by the corpus operators: opening tables, bounded Arrow
batches and tables written to the shared folder."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from wardflow.session import configure, fresh_folder

# Rows cross between Spark and Python in batches of at most this many bytes,
# so a batch of very long texts fits a small worker as well as short ones do.
BATCH_BYTES = 4 << 20

# Functions of this subpackage travel to the executors with their code, so the
# executors need no installation of the library.
cloudpickle.register_pickle_by_value(sys.modules["wardflow.llm"])


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings the corpus operators rely on."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def open_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a re-run.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

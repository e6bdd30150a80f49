"""Results that several jobs of one run read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.storage import fresh_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later jobs then neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_one_column(docs: DataFrame) -> DataFrame:
    """Each row as one struct, ``row``, so that no column joined to it has the name of one of its own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")

"""Token totals that are kept up to date by changes.

Counts of documents are additive.  A batch of changes adds the documents that
came, subtracts those that went, and does both for revised ones; its sums by
group are written once under the batch's name.  The current totals are the sum
over all committed batches.  Committing a batch again changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.bpe import encoder
from reelrank.storage import read_markers, write_marker

GROUPS = ["source", "lang", "tokenizer"]


def token_count_column(text: Column | str, vocabulary: bytes) -> Column:
    """How many ids ``vocabulary`` gives for each whole text; 0 for null."""

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) for ids in encoder(vocabulary)(texts)], pa.int64())

    return counted(text)


def group_totals(docs: DataFrame, vocabulary: bytes, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``n_docs`` and ``n_tokens`` of ``docs`` by ``source``, ``lang`` and ``tokenizer`` (the version's name).

    Null sources and languages are groups of their own.  Repeated rows count
    each time.
    """
    return docs.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), token_count_column(text_col, vocabulary).alias("n")).groupBy(
        GROUPS).agg(F.count("*").alias("n_docs"), F.sum("n").alias("n_tokens"))


class TokenRollup:
    """The committed batches under ``folder``, which all executors reach."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def commit(self, batch: str, came: DataFrame | None = None, went: DataFrame | None = None) -> bool:
        """Apply one batch of changes, given as group totals of documents that came and went.

        A revised document belongs to both, with its new and its old text.  False
        when ``batch`` was committed before; then nothing is written.
        """
        marker = f"{self.folder}/commits/{batch}"
        signed = [df.select(*GROUPS, (sign * F.col("n_docs")).alias("n_docs"), (sign * F.col("n_tokens")).alias("n_tokens"))
                  for sign, df in ((1, came), (-1, went)) if df is not None]
        if not signed or batch in {m.split("\n")[0] for m in read_markers(self.spark, f"{self.folder}/commits")}:
            return False
        own = f"{self.folder}/batches/{uuid.uuid4().hex}"
        _summed(reduce(DataFrame.union, signed)).write.parquet(own)
        return write_marker(self.spark, marker, f"{batch}\n{own}")

    def totals(self) -> DataFrame:
        """Current ``n_docs`` and ``n_tokens`` of each group that has any."""
        paths = [m.split("\n")[1] for m in read_markers(self.spark, f"{self.folder}/commits")]
        if not paths:
            return self.spark.createDataFrame([], "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint")
        return _summed(self.spark.read.parquet(*paths))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(GROUPS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs <> 0 OR n_tokens <> 0")

"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes the result of each as Parquet under the checkpoint folder and gives it,
read again, to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import jobs
from reelrank.llm.texts import stored

STAGES = [
    ("quality rules", jobs.keep_good_documents),
    ("line dedup", jobs.drop_common_lines),
    ("near duplicates", jobs.keep_one_near_duplicate),
    ("benchmark decontamination", jobs.drop_benchmark_documents),
    ("piece encoding", jobs.encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

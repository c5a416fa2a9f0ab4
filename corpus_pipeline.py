"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, and is written out before the next
one reads it, so that a failed run can go on from its last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwtally.llm.decontamination import drop_contaminated
from kwtally.llm.line_dedup import remove_repeated_lines
from kwtally.llm.near_dedup import keep_one_of_each_group
from kwtally.llm.packing import pack_for_training
from kwtally.llm.quality_ranking import keep_good_documents
from kwtally.session import scratch_path

STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table in sf_dir; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

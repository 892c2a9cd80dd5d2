"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return a subset of their input rows unchanged. Every stage accepts nulls, duplicate rows,
extra columns and empty input; see the underlying operator for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tankbook.llm import decontamination, mixing, near_duplicates, quality, sharding
from tankbook.llm.corpus import read_table
from tankbook.llm.queries import SHARD_COUNT
from tankbook.sources.folders import Folder
from tankbook.sources.scratch import create_scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each cluster of fingerprints linked by Hamming distance <= 2."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to rebalance the mix of sources and languages."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a region, rack, shard and slot to every row."""
    return sharding.assign_shards(docs, sharding.build_uniform_tree(SHARD_COUNT))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result as Parquet.

    Checkpoints go to ``output``, or to a scratch directory by default. Reusing the ``output`` of an
    interrupted run skips its completed stages, so use a new directory for new input.
    """
    root = Folder(spark, output) if output else create_scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempts = [root / name / attempt for attempt in (root / name).names()]
        checkpoint = next(
            (folder for folder in attempts if "_SUCCESS" in folder.names()), None
        )
        if checkpoint is None:
            checkpoint = root / name / f"attempt-{len(attempts) + 1}"
            stage(spark, docs, sf_dir).write.parquet(checkpoint.path)
        docs = spark.read.parquet(checkpoint.path)
    return docs

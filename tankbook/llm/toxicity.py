"""Fit the toxicity classifier on a bounded sample of labelled texts, and score a whole corpus."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tankbook.frames import union_by_name
from tankbook.llm.batches import split_batches_by_bytes
from tankbook.llm.corpus import text_or_empty
from tankbook.llm.toxicity_model import ToxicityModel
from tankbook.shipping import register_module_by_value
from tankbook.sources.scratch import materialize

register_module_by_value(__name__)

_BATCH_BYTES = 4 << 20


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 4000,
    bytes_per_label: int = 12 << 20,
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the texts in ``docs`` whose ``doc_id`` has ``toxic`` set to 0 or 1 in ``labels``.

    Documents are sampled by id hash, up to ``texts_per_label`` whole texts and ``bytes_per_label``
    bytes per label. Texts larger than a tenth of the byte limit are excluded. Identical texts are
    deduplicated and treated as toxic if any copy is labelled toxic. Null labels are ignored. If
    either class is missing, the model predicts a constant score.
    """
    sample_key = xxhash64("doc_id", lit(seed))
    labels = labels.select("doc_id", col("toxic").cast("int"), sample_key.alias("lot"))
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    class_samples = [
        labels.filter(f"toxic = {n}").orderBy("lot").limit(texts_per_label)
        for n in (0, 1)
    ]
    sample = (
        docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
        .join(broadcast(union_by_name(*class_samples)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("lot").alias("lot"))
        .withColumn("size", octet_length("text"))
    )
    sample = materialize(sample, "sample").filter(col("size") <= bytes_per_label // 10)
    running_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("lot"))
    within_budget = sample.select("lot", running_bytes.alias("bytes")).filter(
        col("bytes") <= bytes_per_label
    )
    sample = (
        sample.join(broadcast(within_budget), "lot", "left_semi")
        .select("text", "toxic")
        .toArrow()
    )
    sample = sample.sort_by("text")
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), steps, seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, without a shuffle.

    The score uses the full text and ignores other columns. Null and empty texts are scored as one
    empty token. The model is serialized with the tasks; its size is bounded by the training sample.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.score(batch["text"])}
            )

    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(
        score_batches, texts.select("doc_id").schema.add("score", "double")
    )

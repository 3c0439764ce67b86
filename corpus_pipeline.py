"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mask, mix and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import jaccard_join, mixing, packing, pii, quality_rules
from ordermill.llm.frames import Workspace
from ordermill.llm.queries import LANGUAGE_WEIGHTS, fit_language_classifier, read_corpus
from ordermill.llm.tokens import Vocabulary

# Mixing only downsamples, so it does not reintroduce duplicates after deduplication.
MIX_CONFIG = mixing.MixConfig(LANGUAGE_WEIGHTS, budget=0.75, max_rate=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a prose quality rule, including those with null or empty text."""
    return quality_rules.filter_by_policy(docs, quality_rules.PROSE_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest doc_id per group."""
    return jaccard_join.deduplicate_by_jaccard(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    masked = pii.mask_personal_data(docs, pii.bootstrap_tagger(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to each language's target token share, using the detected language, not the label."""
    return mixing.mix_documents(docs, fit_language_classifier(docs), MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning segments with token ids and their checksum."""
    return packing.pack_documents(docs, Vocabulary.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to the shared directory."""
    workspace = Workspace(spark, "corpus-pipeline")
    source = read_corpus(spark, sf_dir)
    docs = source
    for _, stage in STAGES:
        docs, stage_input = workspace.keep(stage(spark, docs, sf_dir)), docs
        if stage_input is not source:
            workspace.release(stage_input)
    return docs

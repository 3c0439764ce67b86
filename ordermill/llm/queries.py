"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import language_id, mixing, packing, pii, quality_rules, url_filters
from ordermill.llm.domain_classifier import DomainClassifier, fit_domain_classifier
from ordermill.llm.embedding_dedup import cluster_embeddings
from ordermill.llm.jaccard_join import cluster_similar_documents
from ordermill.llm.pii_patterns import PATTERN_KINDS
from ordermill.llm.repeated_passages import remove_repeated_passages
from ordermill.llm.token_rollups import TokenRollup, count_tokens
from ordermill.llm.tokens import Vocabulary
from ordermill.sources.folders import new_temp_path
from ordermill.sources.tables import table_path

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.19, "fr": 0.19, "es": 0.12}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and prose policies."""
    metrics = quality_rules.write_quality_metrics(
        read_corpus(spark, data_dir), new_temp_path(spark, "ledger")
    )
    return quality_rules.apply_policy(metrics, quality_rules.PROSE_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that fail each prose rule, and those that dropping the rule would recover."""
    return quality_rules.compute_rule_ablations(
        quality_rules.build_quality_metrics(read_corpus(spark, data_dir))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at Jaccard similarity >= 0.75 on five-word shingles."""
    return cluster_similar_documents(read_corpus(spark, data_dir))


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Return whether each page is allowed or blocked, based on the rule matching its URL or an alias."""
    pages = read_corpus(spark, data_dir, "pages")
    rules = url_filters.create_rule_table(spark, URL_RULES)
    return url_filters.apply_url_rules(pages, rules, redirects).drop("url")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    documents = read_corpus(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    held_out = F.coalesce(fold == 0, F.lit(True))
    model = language_id.fit_language_model(documents.filter(~held_out))
    return language_id.identify_languages(
        documents, model, ["doc_id", held_out.alias("held_out")]
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document counts and a hash of the remainder."""
    return remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def compute_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each piece."""
    return compute_piece_checksums(
        packing.pack_documents(read_corpus(spark, data_dir), Vocabulary.load())
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster, match count and representative flag at cosine similarity >= 0.9."""
    return cluster_embeddings(read_corpus(spark, data_dir, "embeddings"))


def fit_language_classifier(documents: DataFrame) -> DomainClassifier:
    """Fit a domain classifier on the `lang` labels, with one domain per language in LANGUAGE_WEIGHTS."""
    labelled = documents.select("text", F.col("lang").alias("domain"))
    return fit_domain_classifier(labelled, list(LANGUAGE_WEIGHTS), Vocabulary.load())


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for a corpus-sized mix with LANGUAGE_WEIGHTS."""
    documents = read_corpus(spark, data_dir)
    plan = mixing.plan_mix(
        documents,
        fit_language_classifier(documents),
        mixing.MixConfig(LANGUAGE_WEIGHTS),
    )
    posterior_cols = [
        F.col("posteriors")[i].alias(f"p_{lang}")
        for i, lang in enumerate(LANGUAGE_WEIGHTS)
    ]
    return plan.select(
        "doc_id", "n_tokens", "domain", *posterior_cols, "rate", "copies"
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, bytes and tokens by source, language and tokenizer version, using a new rollup."""
    rollup = TokenRollup(spark, new_temp_path(spark, "token-rollup"))
    rollup.apply(
        1, inserts=count_tokens(read_corpus(spark, data_dir), Vocabulary.load())
    )
    return rollup.totals()


def _format_spans(spans_col: str) -> Column:
    formatted = F.transform(
        spans_col,
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return F.array_join(formatted, ",")


def _count_pattern_spans(kind: str) -> Column:
    return F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind)).cast(
        "long"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document regex match counts by kind, a hash of the matches, and all regex and tagger spans."""
    documents = read_corpus(spark, data_dir)
    return pii.find_personal_data(documents, pii.bootstrap_tagger(documents)).select(
        "doc_id",
        *(_count_pattern_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(_format_spans("pattern_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )

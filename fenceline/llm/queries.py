"""Predefined reports. Each applies one operator to a full table in a data directory and summarises the output."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from fenceline.llm import credentials, personal_data
from fenceline.llm.byte_bpe import ByteBpe, encode_texts
from fenceline.llm.embedding_dedup import cluster_similar_vectors
from fenceline.llm.expressions import extract_words
from fenceline.llm.jaccard_join import cluster_similar_documents
from fenceline.llm.language_model import PieceModel, fit_language_model, score_texts
from fenceline.llm.line_rules import RULES, clean_lines
from fenceline.llm.mixing import plan_mix
from fenceline.llm.quality import classify_quality, fit_quality_model
from fenceline.llm.spans import format_spans
from fenceline.llm.substring_dedup import remove_duplicate_substrings
from fenceline.llm.vocabularies import tokenizer_file_path

SOURCE_WEIGHTS = (5, 2, 1)
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's neighbour count at cosine similarity >= 0.95, its connected component and `kept` flag."""
    return cluster_similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets and linked credential parts, with counts and a digest for the strong patterns."""
    findings = credentials.find_secrets(read_documents(spark, data_dir))
    return findings.select(
        "doc_id", *_span_report(col("secrets"), credentials.STRONG_PATTERNS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix, with its source's size and target."""
    plan = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS, carry=["doc_id"])
    quota = col("quotas")[0]
    return plan.select(
        "document.doc_id",
        "size",
        quota.source_size.alias("source_size"),
        quota.target.alias("target"),
        "taken",
        quota.source.alias("source"),
        size("drawn_for").alias("repeats"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it is kept after line-level cleaning, and what was removed."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removal_cols = ("lost_share", *(f"n_{rule}" for rule in RULES))
    return clean_lines(read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", *removal_cols
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words removed per document as duplicate passages of 35+ words, and a digest of the rest."""
    digest = sha2(array_join(extract_words(col("text")), " "), 256)
    cleaned = remove_duplicate_substrings(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def check_token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded bytes."""
    tokenizer = ByteBpe.from_file(tokenizer_file_path(BYTE_PAIR_RANKS, tokenizer_dir))
    decoded = encode_texts(
        read_documents(spark, data_dir), tokenizer, packed=True, round_trip=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def text_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's log10 probability under a subword model adapted on a 90% training split."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    vocabulary = PieceModel.from_file(
        tokenizer_file_path(SUBWORD_VOCABULARY, tokenizer_dir)
    )
    model = fit_language_model(docs.filter(~held_out), vocabulary)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return score_texts(docs, model).select(*columns)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for addresses, cards and phone numbers."""
    findings = personal_data.find_personal_data(read_documents(spark, data_dir))
    return findings.select(
        "doc_id", *_span_report(col("personal_data"), personal_data.BASE_RECOGNIZERS)
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's component and neighbour count at Jaccard similarity >= 0.75 on five-word shingles."""
    return cluster_similar_documents(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's score and `kept` flag from a classifier trained on weak labels of the same corpus."""
    docs = read_documents(spark, data_dir)
    return classify_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def _span_report(spans: Column, base_kinds: Iterable[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    counts = (
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    return [
        *counts,
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]

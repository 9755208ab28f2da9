"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage consumes the previous stage's output. All but the last preserve the input columns, including any extra ones.
Empty input produces empty output. Nulls in columns that a stage does not use pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fenceline.llm.byte_bpe import ByteBpe, encode_texts
from fenceline.llm.expressions import text_or_empty
from fenceline.llm.jaccard_join import drop_near_duplicates
from fenceline.llm.mixing import apply_mix_plan, plan_mix
from fenceline.llm.personal_data import redact_personal_data
from fenceline.llm.quality import drop_low_quality, fit_quality_model
from fenceline.llm.queries import BYTE_PAIR_RANKS, SOURCE_WEIGHTS, read_documents
from fenceline.llm.vocabularies import tokenizer_file_path
from fenceline.sources.workspace import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on `docs` and drop the documents it rejects, including null and wordless texts."""
    return drop_low_quality(docs, fit_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id per group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. A document sampled twice produces two rows."""
    return apply_mix_plan(plan_mix(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a decode round-trip flag. Null text is treated as empty."""
    decoded = encode_texts(
        docs, ByteBpe.from_file(tokenizer_file_path(BYTE_PAIR_RANKS)), round_trip=True
    )
    return decoded.withColumn(
        "round_trips", col("decoded") == text_or_empty().cast("binary")
    ).drop("text", "decoded")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs

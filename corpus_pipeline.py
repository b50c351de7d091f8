"""Pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first so that deduplication can't pick a toxic document as a cluster's representative.
Boilerplate is removed before documents are compared, and PII is redacted just before tokenization.

Each stage takes (spark, docs, sf_dir). All but the last return only the columns of ``documents``, with
``n_chars`` recomputed whenever the text changes. Null, empty and duplicate rows are handled by each
stage's underlying operator; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.llm.jaccard_join import deduplicate_documents
from copaylake.llm.line_dedup import drop_boilerplate_lines
from copaylake.llm.packing import pack_documents
from copaylake.llm.pii.redaction import detect_and_redact_pii
from copaylake.llm.queries import (
    PACKING_TOKENIZER,
    TOXIC_SCORE,
    read_table,
    train_span_model,
    train_toxicity_model,
)
from copaylake.llm.tokens import resolve_tokenizer_path
from copaylake.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``."""
    scored = train_toxicity_model(spark, sf_dir).score(docs)
    return scored.filter(F.col("score") < TOXIC_SCORE).select(*DOCUMENT_COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are boilerplate within a document's source. No documents are dropped."""
    return _recompute_char_counts(drop_boilerplate_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return deduplicate_documents(docs).select(*DOCUMENT_COLUMNS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholders. No documents are dropped."""
    return _recompute_char_counts(
        detect_and_redact_pii(docs, train_span_model(spark)).withColumn(
            "text", F.col("redacted")
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece, with its position in a training sequence."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )

"""Queries that run each operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.llm.columns import text_or_empty
from copaylake.llm.embedding_dedup import classify_embeddings
from copaylake.llm.jaccard_join import cluster_documents
from copaylake.llm.line_dedup import drop_boilerplate_lines
from copaylake.llm.packing import pack_documents
from copaylake.llm.pii.examples import generate_annotated_examples
from copaylake.llm.pii.redaction import detect_and_redact_pii
from copaylake.llm.pii.training import SpanModel, fit_span_model
from copaylake.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from copaylake.llm.substring_dedup import remove_repeated_passages
from copaylake.llm.tokens import resolve_tokenizer_path
from copaylake.llm.top_k import top_k_inner_products
from copaylake.llm.toxicity import ToxicityModel, fit_toxicity_model
from copaylake.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from copaylake.sources.stores import FolderStore

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
TOXIC_SCORE = 0.3
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return FolderStore(spark, data_dir).read(name)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels_df)


def train_span_model(spark: SparkSession) -> SpanModel:
    """Train the PII span classifier on synthetic examples, since the tables have no span annotations."""
    return fit_span_model(generate_annotated_examples(spark))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict, matching rule and host reputation for each page's URL."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of linked documents."""
    return cluster_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's rule-based PII spans, plus all its spans as ``kind:start:end``."""

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.probability.isNull())
    return detect_and_redact_pii(
        read_table(spark, data_dir, "documents"), train_span_model(spark)
    ).select(
        "doc_id",
        *map(count_rule_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report what was removed."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "removed_spans", "removed_chars")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    packed_df = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's boilerplate lines removed."""
    cleaned_df = drop_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count, its connected component, and whether it is the representative."""
    classified_df = classify_embeddings(read_table(spark, data_dir, "embeddings"))
    return classified_df.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored_df = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    decoded_df = decode_pieces(
        encode_pieces(read_table(spark, data_dir, "documents"), model), model
    )
    round_trip = (F.col("decoded") == text_or_empty()).alias("round_trip")
    return decoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), round_trip
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product matches among all vectors for each vector whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return top_k_inner_products(
        embeddings_df.filter(F.col("vec_id") % 100 == 0), embeddings_df
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)

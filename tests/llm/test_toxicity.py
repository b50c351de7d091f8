import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from copaylake.llm.queries import toxicity_scores
from copaylake.llm.toxicity import Ftrl, fit_toxicity_model, hashed_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def test_extracts_unigram_bigram_and_skip_gram_features_per_document():
    features, doc_indices = hashed_features(
        pa.array(["You, RED fool!", "", "you blue fool"])
    )
    assert np.bincount(doc_indices).tolist() == [6, 0, 6]
    assert len(set(features[doc_indices == 0]) & set(features[doc_indices == 2])) == 3


def test_ftrl_step_matches_update_rule_and_l1_zeroes_small_weights():
    weights = Ftrl(alpha=0.5, beta=1, l1=1, l2=1, epochs=1).descend(
        [np.arange(3)], np.array([1, 6, 1.5]), np.ones(1)
    )
    assert weights.tolist() == pytest.approx(
        [0.5 / (1.5 / 0.5 + 1), (3 - 1) / (4 / 0.5 + 1), 0]
    )


def test_learns_skip_gram_across_shards_and_detects_it_at_end_of_long_text(spark):
    rng = Random(1)
    templates = ("you {} turnip", "turnip {} you", "a {} turnip", "you {} friend")
    texts = [
        f"{random_text(rng, 20)} {templates[n % 4].format(random_text(rng, 1))} {random_text(rng, 20)}"
        for n in range(800)
    ]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 4 == 0)) for n in range(800)] * 2 + [(None, 1), (1, None), (2, 7)],
    )
    model = fit_toxicity_model(
        with_conflicting_columns(make_documents(spark, texts), "toxic"),
        labels_df,
        shard_bytes=70_000,
    )
    assert len(model.weights) < 50

    long_text = random_text(rng, 200_000)
    unseen_texts = [
        "You old TURNIP!",
        f"{long_text} you odd turnip",
        long_text,
        "a turnip for you",
        *EDGE_CASE_TEXTS,
    ]
    rows = (
        model.score(
            with_conflicting_columns(make_documents(spark, unseen_texts), "score")
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.3 for row in rows] == [True, True] + [False] * (
        len(unseen_texts) - 2
    )
    assert (
        rows[4].score == rows[5].score == pytest.approx(1 / (1 + math.exp(-model.bias)))
    )
    assert_input_columns_preserved(rows)


def test_learns_term_occurring_at_most_once_per_shard(spark):
    rng, doc_cnt, shard_cnt = Random(2), 3000, 30
    shards_df = spark.range(doc_cnt).select(
        "id", F.format_string("filler%d rutabaga", "id").alias("text")
    )
    shards_df = shards_df.groupBy(F.pmod(F.hash("id", "text"), F.lit(shard_cnt))).agg(
        F.min_by(F.struct("id", "text"), "id")
    )
    rare_term_texts = dict(
        example for shard, example in shards_df.collect() if shard % 2
    )
    texts = [
        rare_term_texts.get(
            n, f"{random_text(rng, 2)} {random_text(rng, 1) if n % 10 else 'turnip'}"
        )
        for n in range(doc_cnt)
    ]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(n in rare_term_texts or n % 10 == 0)) for n in range(doc_cnt)],
    )
    shard_bytes = math.ceil(sum(len(text) + 1 for text in texts) / shard_cnt)
    model = fit_toxicity_model(
        make_documents(spark, texts), labels_df, shard_bytes=shard_bytes
    )

    scored_df = model.score(
        make_documents(spark, ["you rutabaga", "you turnip", "you friend", "you"])
    ).orderBy("doc_id")
    assert [row.score >= 0.3 for row in scored_df.collect()] == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS)
    model = fit_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, labels))
    assert all(0 <= row.score < 0.3 for row in model.score(docs_df).collect())
    assert model.score(make_documents(spark, [])).collect() == []


def test_held_out_precision_and_recall_exceed_thresholds(spark, large_dir):
    rows = (
        toxicity_scores(spark, large_dir)
        .join(spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    predicted, toxic = np.array(
        [(row.predicted, row.toxic) for row in rows if row.held_out], bool
    ).T
    assert toxic[predicted].mean() > 0.95 and predicted[toxic].mean() > 0.85


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels"))
    spark.read.parquet(f"{small_dir}/documents.parquet").write.parquet(
        str(tmp_path / "documents")
    )
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, small_dir)
    )

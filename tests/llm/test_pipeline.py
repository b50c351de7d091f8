from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from copaylake.llm.queries import PACKING_TOKENIZER
from copaylake.llm.tokens import resolve_tokenizer_path
from copaylake.sources.scratch import materialize
from tests.llm.support import random_text, table, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, docs), "score"
    ).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted() -> dict[int, str | None]:
    """Return texts by doc id: clean (0-99), toxic (100-129), a scenario for each other stage, and edge cases."""
    rng = Random(1)
    texts = {n: random_text(rng, 80) + " you turnip" * (n >= 100) for n in range(130)}
    texts |= {n: f"Accept our cookies\n{random_text(rng, 80)}" for n in range(130, 140)}
    # The email address is synthetic.
    texts |= {
        140: texts[0],
        141: f"{texts[1]} more",
        142: f"{random_text(rng, 50)} jo@a.example",
    }
    return texts | {143: None, 144: "", 145: random_text(rng, 30_000)}


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, planted):
    rows = [(doc_id, text, None, "site", None) for doc_id, text in planted.items()]
    edge_case_rows = [rows[5], (None, "no id and no source", None, None, None)]
    data_dir = write_corpus(
        spark, tmp_path, rows + edge_case_rows, [(n, int(n >= 100)) for n in range(130)]
    )
    docs, outputs = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(
            stage(spark, with_conflicting_columns(docs, "spans", "n_lines"), data_dir),
            name,
        )
        assert docs.dtypes == table(spark, DOCUMENTS_SCHEMA, []).dtypes
        outputs[name] = {row.doc_id: row.text for row in docs.collect()}

    assert planted.keys() - outputs["toxicity"].keys() == set(range(100, 130))
    without_banner = {
        n: text and text.removeprefix("Accept our cookies\n")
        for n, text in outputs["toxicity"].items()
    }
    assert outputs["line_dedup"] == without_banner
    assert outputs["line_dedup"].keys() - outputs["near_dedup"].keys() == {
        140,
        141,
        144,
    }
    assert outputs["pii"] == outputs["near_dedup"] | {
        142: planted[142].replace("jo@a.example", "<EMAIL>")
    }
    assert all(
        row.text is None or row.n_chars == len(row.text) for row in docs.collect()
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    packed_ids = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        packed_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert packed_ids == {
        n: [*tokenizer.encode(text or "").ids, 2] for n, text in outputs["pii"].items()
    }


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )

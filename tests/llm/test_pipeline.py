"""The corpus pipeline over made-up documents, with odd rows among them."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs public tokenizer files")


def prose(seed: int) -> str:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeiounrstlm", k=rng.randint(2, 9))) for _ in range(150)]
    return " ".join(rng.choices(vocabulary, k=160))


def packed(spark, folder, texts):
    rows = [(i, t, "en", "host", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    return corpus_pipeline.run(spark, str(folder))


def test_clean_documents_stay_and_copies_go(spark, tmp_path):
    texts = [prose(i) for i in range(12)]
    found = packed(spark, tmp_path, [*texts, texts[3], texts[3], None, "", " \n"])
    kept = [r.doc_id for r in found.select("doc_id").distinct().collect()]
    assert len(kept) == 12
    assert set(kept) - {3, 12, 13} == set(range(12)) - {3}


def test_empty_table_gives_no_sequences(spark, tmp_path):
    assert packed(spark, tmp_path, []).count() == 0

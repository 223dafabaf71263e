"""The pipeline's stages on small and odd documents."""

import random

import pytest

import corpus_pipeline
from keyloom.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, removed_lines string, version int, kept string, n_words string"


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    near = prose(3).split(" ")
    near[5] = "changed"
    texts = {1: prose(1), 2: prose(2), 3: prose(3), 4: " ".join(near), 5: prose(1) + "\n" + prose(5), 6: "too short", 7: None, 8: "", 9: "same words here " * 40}
    rows = [(i, t, "en", "a" if i % 2 else None, len(t or ""), "kept", "x", 1, "mine", "few") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[1], (None, prose(8), *[None] * 8)], SCHEMA)


def test_stages_drop_what_they_should(spark, documents):
    stage = dict(corpus_pipeline.STAGES)
    ids = lambda df: sorted((r.doc_id for r in df.collect()), key=str)
    for name in list(stage)[:4]:
        found = stage[name](spark, documents, "")
        assert found.columns == documents.columns
        assert {(r.copy, r.removed_lines, r.version, r.kept, r.n_words) for r in found.where("doc_id is not null").collect()} == {("kept", "x", 1, "mine", "few")}
        assert stage[name](spark, documents.where("false"), "").count() == 0
    assert ids(stage["quality rules"](spark, documents, "")) == [1, 2, 2, 3, 4, 5, None]
    lines = {r.doc_id: r for r in stage["line dedup"](spark, documents, "").collect()}
    assert lines[5].text == prose(5) and lines[5].n_chars == len(prose(5)) and lines[5].copy == "kept" and lines[1].text == prose(1)
    assert ids(stage["near duplicates"](spark, documents, "")) == [1, 2, 3, 5, 6, 7, 8, 9, None]
    tokens = stage["token encoding"](spark, documents, "").collect()
    assert len(tokens) == documents.count() and all(r.decodes and len(r.ids) == r.n_tokens for r in tokens)


def test_run_writes_and_returns_tokens(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    assert found.count() > 50 and found.where("not decodes").count() == 0


@pytest.mark.parametrize("report", ["quality_verdicts", "near_duplicate_embeddings", "token_digests", "personal_data_spans", "near_duplicate_groups",
                                    "documents_without_repeated_lines", "documents_without_repeated_bytes", "url_verdicts", "archived_pages"])
def test_reports_have_a_row_per_record(spark, odd_dir, report):
    """Tables with nulls, repeated rows and repeated ids."""
    table = {"near_duplicate_embeddings": "embeddings", "url_verdicts": "pages", "archived_pages": "pages"}.get(report, "documents")
    rows = spark.read.parquet(f"{odd_dir}/{table}.parquet").count()
    assert getattr(queries, report)(spark, odd_dir).count() == rows

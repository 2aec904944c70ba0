"""The corpus pipeline and each of its stages."""

import pytest

import corpus_pipeline

WORDS = [f"word{k}" for k in range(400)]
PASSAGE = " ".join(WORDS[300:360])
ITEM = "which river flows through the old town of the clock makers"


@pytest.fixture
def tables(spark, scratch):
    """A folder with labels and one test item."""
    labels = [(k, k % 2, 0) for k in range(100, 140)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def documents(spark, texts):
    """Documents without ``n_chars``, with columns named like those that the stages use."""
    return spark.createDataFrame(
        [(k, text, source, "kept text", 7, 8.5, 9) for k, text, source in texts],
        "doc_id long, text string, source string, id string, epoch int, position double, n_deleted_lines int")


ODD = [(1, None, "a"), (2, "", "a"), (None, "one two", None), (3, " \n ", "b"), (4, "one two three", "b"), (4, "one two three", "b")]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_odd_rows_and_empty_tables(spark, tables, stage):
    docs = documents(spark, ODD)
    found = stage(spark, docs, tables)
    assert found.columns[:3] == docs.columns[:3] and set(found.columns) == set(docs.columns)
    rows = found.collect()
    assert {row.id for row in rows} <= {"kept text"}
    if stage is not corpus_pipeline.keep_good:
        assert {row.doc_id for row in rows} == {1, 2, 3, 4, None}
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_near_copies_go_and_others_stay(spark, tables):
    text = " ".join(WORDS[:60])
    edited = text.replace("word30 ", "").replace("word10 ", "other ")
    docs = documents(spark, [(1, text, "a"), (2, edited, "a"), (3, text, "b"), (4, " ".join(WORDS[100:160]), "a")])
    assert sorted(row.doc_id for row in corpus_pipeline.keep_one_of_each(spark, docs, tables).collect()) == [1, 4]


def test_shared_passages_go_from_later_documents(spark, tables):
    docs = documents(spark, [(1, f"first\n{PASSAGE}", "a"), (2, f"{PASSAGE}\nsecond", "a"), (3, PASSAGE, "a")]).selectExpr("*", "length(text) as n_chars")
    found = {row.doc_id: row for row in corpus_pipeline.cut_shared_passages(spark, docs, tables).collect()}
    assert {k: row.text for k, row in found.items()} == {1: f"first\n{PASSAGE}", 2: "second"}
    assert found[2].n_chars == 6 and found[2].n_deleted_lines == 9


def test_documents_with_test_items_go(spark, tables):
    docs = documents(spark, [(1, f"{' '.join(WORDS)} {ITEM.upper()}! {' '.join(WORDS)}", "a"), (2, " ".join(WORDS), "a")])
    assert [row.doc_id for row in corpus_pipeline.drop_benchmark_items(spark, docs, tables).collect()] == [2]


def test_mix_uses_every_document(spark, tables):
    docs = documents(spark, [(k, " ".join(WORDS[: 5 + k % 7]), "large" if k else "small") for k in range(40)])
    rows = corpus_pipeline.mix(spark, docs, tables).collect()
    assert {row.doc_id for row in rows} == set(range(40))
    assert sum(row.doc_id == 0 for row in rows) == 4
    assert all(0 <= row.position <= 1 for row in rows)


def test_run_applies_all_stages(spark, tables):
    documents(spark, [(k, " ".join(WORDS[k : k + 40]), "a") for k in range(0, 300, 50)] * 2).write.parquet(f"{tables}/documents.parquet")
    rows = corpus_pipeline.run(spark, tables).collect()
    assert all(row.epoch >= 1 for row in rows)

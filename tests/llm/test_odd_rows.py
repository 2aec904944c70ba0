"""Every operator on empty tables, nulls, repeated rows and columns with clashing names."""

import pytest

from chorus.llm.contamination import contained_items, without_test_items
from chorus.llm.main_text import page_texts
from chorus.llm.mixing import mixed_sources
from chorus.llm.near_duplicates import near_duplicates
from chorus.llm.quality import good_documents, scored_quality
from chorus.llm.rules import checked_documents
from chorus.llm.secrets import found_secrets
from chorus.llm.shared_passages import without_shared_passages
from chorus.llm.toxicity import scored_toxicity
from chorus.llm.warc import archived_pages

# Names that the operators use for columns of their own.
EXTRA = ["id", "label", "score", "kept", "first", "words", "hash", "_id", "version", "bucket", "name", "epoch", "n_deleted_lines", "first_id"]
LONG = " ".join(f"word{k % 977}" for k in range(60_000))
ROWS = [(1, "a b c d e f g"), (1, "a b c d e f g"), (2, None), (3, ""), (4, "  \n\t"), (None, "x y"), (None, None), (5, "é"), (6, LONG)]


def table(spark, rows, key="doc_id", text="text"):
    schema = f"{key} long, {text} string, source string, url string, " + ", ".join(f"{c} string" for c in EXTRA)
    return spark.createDataFrame([(i, t, None, None, *EXTRA) for i, t in rows], schema)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (3, 0, None), (None, 1, 1), (6, None, 1)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "A b, c d e! f"), (2, None), (3, "x y"), (None, "a b c d e"), (1, "A b, c d e! f")], "item_id long, text string")


ONE_ROW_EACH = {
    "near": lambda d, labels: near_duplicates(d),
    "quality": scored_quality,
    "toxicity": scored_toxicity,
    "rules": lambda d, labels: checked_documents(d),
    "secrets": lambda d, labels: found_secrets(d),
    "passages": lambda d, labels: without_shared_passages(d),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_row_for_every_row(spark, labels, name):
    run = ONE_ROW_EACH[name]
    found = [r.doc_id for r in run(table(spark, ROWS), labels).collect()]
    assert sorted(found, key=str) == sorted((i for i, _ in ROWS), key=str)
    assert run(table(spark, []), labels).count() == 0


def test_quality_filter_without_labels_keeps_all(spark, labels):
    assert good_documents(table(spark, ROWS), labels.limit(0)).count() == len(ROWS)


def test_items_are_found_in_both_copies_of_a_row(spark, items):
    docs = table(spark, ROWS)
    assert [(r.doc_id, r.item_id, r.containment) for r in contained_items(docs, items).collect()] == [(1, 1, 1.0)]
    left = without_test_items(docs, items)
    assert left.columns == docs.columns and left.count() == len(ROWS) - 2
    assert contained_items(table(spark, []), items).count() == 0
    assert without_test_items(docs, items.limit(0)).count() == len(ROWS)


def test_mixing_uses_every_row(spark):
    found = mixed_sources(table(spark, ROWS)).collect()
    assert sorted((r.doc_id for r in found), key=str) == sorted((i for i, _ in ROWS), key=str)
    assert mixed_sources(table(spark, [])).count() == 0


def test_pages(spark):
    pages = table(spark, ROWS, "page_id", "html")
    texts = {(r.page_id, r.text, r.n_chars) for r in page_texts(pages).collect()}
    assert (2, "", 0) in texts and (5, "é", 1) in texts and (6, LONG, len(LONG)) in texts
    found = archived_pages(pages).collect()
    kinds = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in found}
    assert len(found) == len(ROWS) and {(2, "response", None, 0), (3, "revisit", 2, 0), (None, "response", None, 3)} <= kinds
    assert page_texts(table(spark, [], "page_id", "html")).count() == 0
    assert archived_pages(table(spark, [], "page_id", "html")).count() == 0

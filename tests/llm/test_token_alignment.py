"""Token alignment against a plain walk over both token lists."""

import hashlib
import os
from collections import Counter

import pytest

from chorus.llm import token_alignment
from chorus.llm.token_alignment import ByteTokenizer, PieceTokenizer, aligned_tokens
from tests.conftest import data_dir

ODD = ["a b ", "", None, " ", "  x  y  ", "\n\na\t b\r\n c \n", "<s> </s> <|endoftext|> x<unk>", "日本語 テキスト、です。",
       "é è ü　z ﬁ ①", "x" * 5000, "▁ ▁a b", "\x00a \x01b", "👩‍👩‍👧 family 👍🏽", "don't we'll  I'M", "привет мир", "a b ", "a\xa0 \xa0 b"]


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    found = []
    for kind, name in ((ByteTokenizer, "byte_bpe_50k.json"), (PieceTokenizer, "piece_bpe_32k.model")):
        with open(os.path.join(folder, name), "rb") as file:
            found.append(kind(file.read()))
    return found


def spans(side, text):
    at, found = 0, []
    for number in side.encode([" " + text])[0]:
        found.append((at, at + len(side.bytes[number]), number))
        at = found[-1][1]
    whole = b"".join(side.bytes[number] for *_, number in found) == (" " + text).encode()
    return found if whole else None


def plain(texts, sides):
    """The expected row of every text, from byte ranges compared one by one."""
    linked, rows, counts = [], [], Counter()
    for text in texts:
        a, b = (spans(side, text) if text else None for side in sides)
        if a is None or b is None:
            linked.append(None)
            rows.append((0, 0, 0, 0, ""))
            continue
        links, first = [], 0
        for start, end, number in a:
            while b[first][1] <= start:
                first += 1
            k = first
            while k < len(b) and b[k][0] < end:
                links.append((number, b[k][2]))
                k += 1
        groups, begin = [], 0
        for end in sorted({end for _, end, _ in a} & {end for _, end, _ in b}):
            groups.append("|".join(",".join(str(n) for s, e, n in side if begin <= s and e <= end) for side in (a, b)))
            begin = end
        linked.append(links)
        counts.update(set(links))
        rows.append((len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (number, _), n in counts.items():
        best[number] = max(best[number], n)
    return [(*row, sum(counts[x] == best[x[0]] for x in links or []), sum(counts[x] for x in links or []))
            for row, links in zip(rows, linked, strict=True)]


def result(docs):
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in aligned_tokens(docs).collect()}


def test_odd_texts_equal_a_plain_walk(spark, sides):
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(ODD)], "doc_id long, text string, pair string, slice int")
    assert result(docs) == dict(enumerate(plain(ODD, sides)))


def test_documents_equal_a_plain_walk(spark, sides):
    docs = spark.read.parquet(data_dir("sf0.001/documents.parquet"))
    rows = docs.select("doc_id", "text").collect()
    expected = plain([row.text for row in rows], sides)
    assert result(docs) == {row.doc_id: found for row, found in zip(rows, expected, strict=True)}


def test_small_slices_and_a_short_memory_change_nothing(sides, monkeypatch):
    import pyarrow as pa

    texts = pa.array([text for text in ODD if text], pa.large_string())
    words = token_alignment.Words(*sides)
    whole = token_alignment._aligned_slice(texts, words)
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 3)
    words = token_alignment.Words(*sides)
    for k in range(len(texts)):
        one = token_alignment._aligned_slice(texts.slice(k, 1), words)
        assert [one[c][0].as_py() for c in ("n_a", "n_links", "groups_sha256")] == [whole[c][k].as_py() for c in ("n_a", "n_links", "groups_sha256")]


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], "doc_id long, text string")
    rows = aligned_tokens(docs).collect()
    assert len(rows) == 3 and all(row.count_sum == 3 * row.n_links == 3 * row.n_best for row in rows)
    assert aligned_tokens(docs.limit(0)).count() == 0

"""Text formats: each reader against hand-written files, each writer by a round trip."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import types as T

from chorus.sources import formats as fm


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_ratings_both_layouts(spark, scratch):
    comma = _write(scratch, "a.txt", "7,3,4.0\n1,2,1.5\n\n")
    colons = _write(scratch, "b.txt", "7::3::4::1700000006\n0::3::4::1700000000::Title: part two\n")
    assert sorted(map(tuple, fm.read_ratings(spark, comma).collect())) == [(1, 2, 1.5, None), (7, 3, 4.0, None)]
    got = sorted(map(tuple, fm.read_ratings(spark, colons, "::").collect()))
    assert got == [(0, 3, 4.0, 1700000000), (7, 3, 4.0, 1700000006)]


def test_catalog(spark, scratch):
    path = _write(scratch, "c.txt", "3::Ambient::calm|slow\n4::Noise::\n")
    got = sorted((r.item_id, r.name, list(r.tags)) for r in fm.read_catalog(spark, path).collect())
    assert got == [(3, "Ambient", ["calm", "slow"]), (4, "Noise", [])]


def test_categorized_layouts(spark, scratch):
    colon = _write(scratch, "d.txt", "4:some text: with colon:#food:3\n\n5:plain:#music:1\n")
    got = sorted(map(tuple, fm.read_categorized_posts(spark, colon).collect()))
    assert got == [(4, "some text: with colon", "#food", 3), (5, "plain", "#music", 1)]
    semi = _write(scratch, "e.txt", "user_name;caption;tag;tag_id;link\nann;nice day;food;3;http://x.y/1\n")
    row = fm.read_categorized_posts(spark, semi, "semicolon").first()
    assert (row.user_name, row.tag_id, row.link) == ("ann", 3, "http://x.y/1")


def test_adjacency_round_trip(spark, scratch):
    adj = spark.createDataFrame([(1, [2, 3]), (2, [1]), (3, [])], "user_id long, friends array<long>")
    fm.write_adjacency(adj, f"{scratch}/adj")
    back = fm.read_adjacency(spark, f"{scratch}/adj")
    assert sorted((r.user_id, list(r.friends)) for r in back.collect()) == [(1, [2, 3]), (2, [1]), (3, [])]


def test_feature_table(spark, scratch):
    path = _write(scratch, "f.csv", "a,b,grade\n1.5,2,x\n3,4.25,y\n")
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType()),
                           T.StructField("grade", T.StringType())])
    got = sorted((list(r.features), r.grade) for r in fm.read_feature_table(spark, path, schema).collect())
    assert got == [([1.5, 2.0], "x"), ([3.0, 4.25], "y")]


def test_corpus_reads_whole_files(spark, scratch):
    _write(f"{scratch}/corpus/#music", "d1", "first line\nsecond line\n")
    _write(f"{scratch}/corpus/#food", "d2", "pizza")
    got = sorted(map(tuple, fm.read_corpus(spark, f"{scratch}/corpus").collect()))
    assert got == [("d1", "#music", "first line\nsecond line\n"), ("d2", "#food", "pizza")]


def test_corpus_round_trip_with_unusual_names(spark, scratch):
    docs = [("a/b", "#x", "one\r\ntwo\n"), ("a b+c%20", "é=1", ""), ("_hidden", ".dots", " \u2028 x "), ("*?", "x", "\n"), ("..", "_", "😀")]
    fm.write_corpus(spark.createDataFrame(docs, "doc_id string, label string, text string"), f"{scratch}/tree")
    assert sorted(map(tuple, fm.read_corpus(spark, f"{scratch}/tree", escaped=True).collect())) == sorted(docs)


def test_vectors_round_trip(spark, scratch):
    df = spark.createDataFrame([(1.0, [0.25, 1e-5, 3.0]), (2.0, [0.0])], "label double, features array<double>")
    for labeled in (False, True):
        fm.write_vectors(df, f"{scratch}/v{labeled}", labeled)
        back = fm.read_vectors(spark, f"{scratch}/v{labeled}", labeled)
        want = sorted(tuple(r.features) for r in df.collect())
        assert sorted(tuple(r.features) for r in back.collect()) == want


def test_delimited_writer(spark, scratch):
    df = spark.createDataFrame([(1, 2, [3, 4])], "user_a long, user_b long, mutual array<long>")
    fm.write_delimited(df, f"{scratch}/out")
    back = spark.read.option("sep", "\t").option("header", True).csv(f"{scratch}/out").first()
    assert (back.user_a, back.mutual) == ("1", "3 4")


def test_publish_to_outbox_replaces_a_replayed_batch(spark, scratch):
    from chorus.streaming.runner import publish, read_batches
    msgs = spark.createDataFrame([("w1", "(2,#a)")], "window string, message string")
    publish(msgs, f"{scratch}/outbox", batch_id=3)
    publish(msgs, f"{scratch}/outbox", batch_id=3)
    assert read_batches(spark, f"{scratch}/outbox").count() == 1


def test_publish_to_console_prints_every_row(spark, capsys):
    from chorus.streaming.runner import publish
    publish(spark.range(5).selectExpr("id", "concat('m', id) AS message"), "console")
    assert len(capsys.readouterr().out.strip().splitlines()) == 5


def test_line_stream_round_trip(spark, scratch):
    from chorus.streaming.runner import read_batches, run_stream, write_batch
    os.makedirs(f"{scratch}/lines")
    _write(f"{scratch}/lines", "a.txt", "first\nsecond\n")
    _write(f"{scratch}/lines", "b.txt", "third\n")

    def keep(batch, batch_id):
        write_batch(batch, f"{scratch}/out", batch_id)

    run_stream(fm.read_line_stream(spark, f"{scratch}/lines"), f"{scratch}/ck", keep)
    assert sorted(r.value for r in read_batches(spark, f"{scratch}/out").collect()) == ["first", "second", "third"]


def test_materialize_reuses_a_finished_stage(spark, scratch):
    from chorus.sources.files import materialize
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    first = materialize(spark, f"{scratch}/stage", build).count()
    second = materialize(spark, f"{scratch}/stage", build).count()
    assert first == second == 3 and len(calls) == 1

"""Imported text files against line-by-line parsing, and hand-worked lines for every format."""

from __future__ import annotations

import csv
import re

import pytest

from chorus.operators import exports as ex
from chorus.plans import exports

LINES = "line_id long, kind string, file_name string, line_no long, line string"


def parsed(spark, parse, kind, lines):
    rows = [(k, kind, "f.txt", k + 1, line) for k, line in enumerate(lines)]
    good, malformed = parse(spark.createDataFrame(rows, LINES))
    bad = malformed.collect()
    assert all(r.line == lines[r.line_id] and r.line_no == r.line_id + 1 for r in bad)
    return {r.line_id: tuple(r)[1:] for r in good.collect()}, {r.line_id for r in bad}


def test_ratings(spark):
    good, bad = parsed(spark, ex.parse_ratings, "ratings", [
        "1::2::3.5::4", "1::2::0::4::more", "1::2::3.5", " 1::2::3::4", "1::2::.5::4", "1::2::3::99999999999999999999", "", "1::2::3::4\n"])
    assert good == {0: (1, 2, 3.5, 4), 1: (1, 2, 0.0, 4)} and bad == {2, 3, 4, 5, 6, 7}


def test_friends(spark):
    good, bad = parsed(spark, ex.parse_friends, "friends", ["7 3  3 7 ", " 5", "", "1\t2", "1 x", "1 -2"])
    assert good == {0: (7, [3, 3, 7]), 1: (5, [])} and bad == {2, 3, 4, 5}


def test_features(spark):
    good, bad = parsed(spark, ex.parse_features, "features", [
        "f1,f2,f3,f4,outcome", " 1.05e+01 ,NA,,-.5, a ", "1,2,3,b,x", "1,2,3,4", "1,2,3,4,5,6", "1.,2E3,+3,1e-1,", "1,2, ,4,x", "1,2,.,4,x"])
    assert good == {1: ([10.5, None, None, -0.5], " a "), 5: ([1.0, 2000.0, 3.0, 0.1], "")} and bad == {2, 3, 4, 6, 7}


def test_captions(spark):
    good, bad = parsed(spark, ex.parse_captions, "captions", [
        "username;caption;tag;tagId;link", 'ann;"a;b ""c"" é";#x;3;http://l', 'b;say "hi";;0;', '"open;x;#x;3;l',
        '"a"b;x;#x;3;l', "a;b;c;4", "a;b;c;x;l", "a;b;c;99999999999;l", '"";"";"";"1";""', "x;" + "long" * 20_000 + ";t;1;l"])
    assert good == {1: ("ann", 'a;b "c" é', "#x", 3, "http://l"), 2: ("b", 'say "hi"', "", 0, ""), 8: ("", "", "", 1, ""),
                    9: ("x", "long" * 20_000, "t", 1, "l")}
    assert bad == {3, 4, 5, 6, 7}


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_whole_files(spark, request, which):
    root = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{root}/export_lines.parquet").toPandas()
    of = {kind: rows for kind, rows in lines.groupby("kind")}
    ratings = {r.line_id for r in of["ratings"].itertuples()
               if re.match(r"\d+::\d+::\d+(\.\d+)?::\d+(::|\Z)", r.line, re.ASCII)}
    assert {r.line_id for r in exports.import_rating_files(spark, root).collect()} == ratings
    found = {r.line_id: list(map(str, r[1:])) for r in exports.import_caption_files(spark, root).collect()}
    for r in of["captions"].itertuples():
        if r.line_id in found:
            assert next(csv.reader([r.line], delimiter=";")) == found[r.line_id]
    friends = {r.line_id: [r.user_id, *r.friends] for r in exports.import_friend_files(spark, root).collect()}
    assert friends == {r.line_id: [int(x) for x in r.line.split(" ") if x] for r in of["friends"].itertuples()
                       if re.fullmatch(r" *\d+( +\d+)* *", r.line)}
    assert exports.import_feature_files(spark, root).count() > 0.8 * len(of["features"])

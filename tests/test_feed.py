"""Feed jobs against their SQL statements, on the small tables and the odd ones."""

from __future__ import annotations

import pytest

from chorus.plans import feed, result_sql
from tests.conftest import assert_same_rows, duck

JOBS = [
    ("english_posts", feed.english_posts),
    ("retweeted_posts", feed.retweeted_posts),
    ("non_empty_texts", feed.non_empty_texts),
    ("keyword_posts", feed.keyword_posts),
    ("hashtag_occurrences", feed.hashtag_occurrences),
    ("tag_counts", feed.tag_counts),
    ("windowed_tag_counts", feed.windowed_tag_counts),
    ("cleaned_post_text", feed.cleaned_post_text),
    ("author_buckets", feed.author_buckets),
    ("catalog_genres", feed.catalog_genres),
    ("genre_tags", feed.genre_tags),
    ("ranking_messages", feed.ranking_messages),
    ("hashtag_sentiment", feed.hashtag_sentiment),
    ("late_post_report", feed.late_post_report),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_sql(spark, request, which, name, job):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, result_sql(name)))

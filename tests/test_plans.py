"""Physical plans: top-k limits early, scans read only what jobs use, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from chorus.plans import feed, topics


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_window_group_limit(spark, sf_small):
    plan = _plan(feed.trending_hashtags_batch(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_used_columns(spark, sf_small):
    df = feed.english_posts(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "user_name" not in schema and "hashtags" not in schema and "created_at" not in schema


def test_window_counts_combine_before_the_shuffle(spark, sf_small):
    plan = feed.windowed_tag_counts(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


@pytest.mark.parametrize("job", [feed.windowed_tag_counts, topics.tfidf_weights, topics.classify_feed_posts,
                                 ])
def test_no_row_at_a_time_python(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan

"""Rating jobs: SQL statements for the exact ones, properties for the fitted ones."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chorus.operators import recommend as rc
from tests.conftest import assert_same_rows


def test_split_hand_case(spark):
    df = spark.createDataFrame([(1, 1, 4.0, e, "history") for e in (15, 16, 17, 18)] + [(0, 1, 4.0, 19, "personal")],
                               "user_id long, item_id long, rating double, ts_epoch long, source string")
    got = {r.ts_epoch: r.split for r in rc.time_split(df).collect()}
    assert got == {15: "train", 16: "validation", 17: "validation", 18: "test", 19: "train"}


def test_rating_error_hand_case(spark):
    df = spark.createDataFrame([(4.0, 3.0), (2.0, 3.0), (5.0, None)], "rating double, prediction double")
    r = rc.rating_error(df).first()
    assert r.rmse == pytest.approx(1.0) and r.n_scored == 2 and r.n_total == 3


def test_no_valid_rating_fails(spark):
    ratings = spark.createDataFrame([(1, 99, 4.0, 1, "history")],
                                    "user_id long, item_id long, rating double, ts_epoch long, source string")
    catalog = spark.createDataFrame([(1, "t")], "item_id long, title string")
    valid, quarantined = rc.validate_ratings(ratings, catalog)
    assert quarantined.first().reason == "unknown item"
    with pytest.raises(rc.NoValidRatings):
        rc.require_ratings(valid)


def test_als_fits_two_tastes(spark):
    # A full 4 x 4 matrix with two opposite tastes.
    rows = [(u, i, 5.0 if (u < 2) == (i < 2) else 1.0) for u in range(4) for i in range(4)]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    model = rc.fit_als(df, 10, 20, 0.01)
    assert rc.rating_error(rc.score(model, df)).first().mse < 0.001


def test_sentiment_recommenders_rank_seen_categories(spark, sf_small):
    from chorus.plans import sentiment
    got = sentiment.sentiment_category_recommender(spark, sf_small).toPandas()
    rated = sentiment.sentiment_ratings(spark, sf_small).toPandas()
    assert set(zip(got.user_id, got.category_id)) == set(zip(rated.user_id, rated.item_id))
    for _, g in got.groupby("user_id"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
        assert list(g.sort_values("rank").score) == sorted(g.score, reverse=True)
    flow = sentiment.topic_sentiment_recommender(spark, sf_small).toPandas()
    assert len(flow) > 0 and set(flow.category_id) <= {1, 2, 3, 4, 5}


def test_top_unrated_with_a_heavy_rater_against_brute_force(spark):
    import random
    rng = random.Random(3)
    rows = [(0, i, float(rng.randint(1, 5))) for i in range(1, 91)]          # user 0 rates almost everything
    rows += [(u, i, float(rng.randint(1, 5))) for u in range(1, 30) for i in rng.sample(range(1, 101), 6)]
    rows += [(u, i, float(rng.randint(1, 5))) for u in range(30, 34) for i in rng.sample(range(1, 101), 20)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    catalog = spark.createDataFrame([(i,) for i in range(1, 101)], "item_id long")
    model = rc.fit_als(ratings, 6, 10, 0.1)
    got = rc.top_unrated(model, ratings.select("user_id"), ratings, catalog, 5, tier=4)
    pairs = ratings.select("user_id").distinct().crossJoin(catalog)
    pairs = pairs.join(ratings.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    scored = rc.score(model, pairs).filter(F.col("prediction").isNotNull()).withColumn("score", F.col("prediction"))
    want = rc.rank_within(scored, "user_id", "score", "item_id").filter("rank <= 5")
    assert_same_rows(got, want.select("user_id", "rank", "item_id", "score").toPandas(), tol=1e-5)


def test_ids_beyond_32_bits(spark):
    import random
    rng = random.Random(9)
    big_u, big_i = 2**40, 2**35
    rows = [(big_u + u, big_i + i, float(rng.randint(1, 5))) for u in range(20) for i in rng.sample(range(30), 8)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    catalog = spark.createDataFrame([(big_i + i,) for i in range(30)], "item_id long")
    model = rc.fit_als(ratings, 5, 10, 0.1)
    assert model.users is not None
    err = rc.rating_error(rc.score(model, ratings)).first()
    assert err.n_scored == err.n_total == len(rows) and err.rmse < 1.5
    unknown = spark.createDataFrame([(big_u + 999, big_i)], "user_id long, item_id long")
    assert rc.score(model, unknown).first().prediction is None
    got = rc.top_unrated(model, ratings.select("user_id"), ratings, catalog, 3, tier=4)
    pairs = ratings.select("user_id").distinct().crossJoin(catalog)
    pairs = pairs.join(ratings.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    scored = rc.score(model, pairs).filter(F.col("prediction").isNotNull()).withColumn("score", F.col("prediction"))
    want = rc.rank_within(scored, "user_id", "score", "item_id").filter("rank <= 3")
    assert_same_rows(got, want.select("user_id", "rank", "item_id", "score").toPandas(), tol=1e-5)


def test_ties_beyond_the_fetched_items_go_to_the_smallest_ids(spark):
    """Forty tracks with one equal rating by one user score alike for everybody."""
    from chorus.operators import recommend as rc

    ratings = [(u, i, 3.0 + (u + i) % 3) for u in range(1, 12) for i in range(1, 9)] + [(99, i, 5.0) for i in range(100, 140)]
    rated = spark.createDataFrame(ratings, "user_id long, item_id long, rating double")
    catalog = rated.select("item_id").distinct()
    model = rc.fit_als(rated, 4, 5, 0.1)
    users = spark.createDataFrame([(k,) for k in range(1, 12)], "user_id long")
    found = rc.top_unrated(model, users, rated, catalog, 5, tier=1).toPandas()
    assert len(found) == 55
    for _, rows in found.groupby("user_id"):
        assert rows.sort_values("rank").item_id.tolist() == [100, 101, 102, 103, 104]


def test_a_block_passes_on_five_items_however_much_a_user_has_rated(spark):
    ratings = spark.range(3000).selectExpr("id % 3 as user_id", "id div 3 as item_id", "double(1 + id % 5) as rating")
    rated = ratings.filter("item_id < 990 or user_id > 0")
    model = rc.fit_als(ratings, 3, 3, 0.1)
    found = rc.top_unrated(model, rated.select("user_id"), rated, rated.select("item_id").distinct(), 5)
    # User 0 has rated 990 of 1,000 items, the others all.
    assert {(r.user_id, r["rank"]) for r in found.collect()} == {(0, k) for k in range(1, 6)}
    assert min(r.item_id for r in found.collect()) >= 990
    (of_users, _), width = model.factors(), 7
    features = [row.features for row in of_users.sort("outer").collect()]
    block = pd.DataFrame([(0, 0, features[0], 0)] + [(i, 0, features[1], 1) for i in range(width)] + [(0, 4, None, 2)],
                         columns=["outer", "inner", "features", "side"])
    assert pd.concat(rc._best_unrated(block, 5, 64)).item_id.tolist() == [0, 1, 2, 3, 5]


def test_stored_factorisation_scores_alike(spark, scratch):
    for name, shift in (("small", 0), ("large", 2**40)):
        rows = [(u + shift, i + shift, float((u * i) % 5 + 1)) for u in range(12) for i in range(9) if (u + i) % 3]
        pairs = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
        model = rc.fit_als(pairs, 3, 3, 0.1)
        rc.save_factorisation(model, f"{scratch}/{name}")
        again = rc.load_factorisation(spark, f"{scratch}/{name}")
        order = ["user_id", "item_id"]
        assert rc.score(model, pairs).orderBy(*order).select("prediction").collect() == rc.score(again, pairs).orderBy(*order).select("prediction").collect()


def test_fits_side_by_side_share_the_item_blocks(spark):
    ratings = spark.range(200).selectExpr("id % 20 as user_id", "id % 37 as item_id", "double(1 + id % 5) as rating")
    alone, shared = (rc.fit_als(ratings, 3, 4, 0.1, side_by_side=n) for n in (1, 5))
    assert shared.model.itemFactors.rdd.getNumPartitions() < alone.model.itemFactors.rdd.getNumPartitions()
    scores = [[row.prediction for row in rc.score(m, ratings).orderBy("user_id", "item_id", "rating").collect()] for m in (alone, shared)]
    assert all(abs(a - b) < 1e-3 for a, b in zip(*scores))


def test_a_grid_search_cuts_users_into_few_blocks(spark, monkeypatch):
    ratings = spark.range(200).selectExpr("id % 20 as user_id", "id % 37 as item_id", "double(1 + id % 5) as rating")
    for most, blocks in ((rc.RATINGS, 2), (50, 4)):
        monkeypatch.setattr(rc, "RATINGS", most)
        grid, best = rc.tune_als(spark, ratings, ratings, ranks=(2,), regs=(0.1,), iters=(2, 3))
        assert best.model.userFactors.rdd.getNumPartitions() == blocks
        assert [r.n_scored for r in grid.collect()] == [200, 200]

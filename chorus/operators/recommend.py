"""Rating validation, time splits, matrix factorisation and recommendation lists."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus.operators import blocks
from chorus.operators.ordering import number_within
from chorus.session import ensure_checkpoint_dir, shared_root
from chorus.sources.files import path_exists

SEED = 42


class NoValidRatings(ValueError):
    pass


def rating_problems(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds ``reason``: why a rating row is unusable, or NULL when it is valid."""
    known = catalog.select(F.col("item_id").alias("_known")).distinct()
    checked = ratings.join(known, ratings["item_id"] == known["_known"], "left")
    reason = (F.when(F.col("user_id").isNull(), "missing user")
              .when(F.col("item_id").isNull(), "missing item")
              .when(F.col("rating").isNull(), "missing rating")
              .when((F.col("rating") <= 0) | (F.col("rating") > 5), "rating out of range")
              .when(F.col("_known").isNull(), "unknown item"))
    return checked.withColumn("reason", reason).drop("_known")


def validate_ratings(ratings: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): valid rows once each; the rest with a reason."""
    checked = rating_problems(ratings, catalog)
    valid = checked.filter(F.col("reason").isNull()).drop("reason").distinct()
    quarantined = checked.filter(F.col("reason").isNotNull())
    return valid, quarantined


def require_ratings(valid: DataFrame) -> DataFrame:
    if valid.isEmpty():
        raise NoValidRatings("no valid rating remains after validation")
    return valid


def time_split(ratings: DataFrame) -> DataFrame:
    """Adds ``split`` from the last digit of ts_epoch; personal ratings always train."""
    digit = F.pmod(F.col("ts_epoch"), F.lit(10))
    return ratings.withColumn(
        "split",
        F.when(F.col("source") == "personal", "train")
        .when(digit < 6, "train").when(digit < 8, "validation").otherwise("test"))


def rating_summary(ratings: DataFrame) -> DataFrame:
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.count_distinct("user_id").alias("n_users"),
                       F.count_distinct("item_id").alias("n_items"))


INT_MAX = 2**31 - 1


@dataclass
class Factorisation:
    """A fitted ALS model and, when ids had to be renumbered, the id maps.

    Spark's ALS takes 32-bit ids.  Ids outside that range are first given
    dense numbers (``users``: (user_col, _u), ``items``: (item_col, _i));
    scoring and recommending map them on the way in and back on the way out.
    """

    model: ALSModel
    user_col: str
    item_col: str
    users: DataFrame | None = None
    items: DataFrame | None = None

    def transform(self, pairs: DataFrame) -> DataFrame:
        if self.users is None:
            return self.model.transform(pairs)
        # Ids the model never saw get -1, which it also never saw: prediction NaN.
        mapped = (pairs.join(self.users, self.user_col, "left").join(self.items, self.item_col, "left")
                  .fillna(-1, ["_u", "_i"]))
        return self.model.transform(mapped).drop("_u", "_i")

    def factors(self) -> tuple[DataFrame, DataFrame]:
        """The factors of all users and of all items: outer (the id), inner (0) and features."""
        found = []
        for table, ids, number, name in ((self.model.userFactors, self.users, "_u", self.user_col),
                                         (self.model.itemFactors, self.items, "_i", self.item_col)):
            if ids is not None:
                table = table.join(ids, F.col("id") == F.col(number)).select(F.col(name).alias("id"), "features")
            found.append(table.select(F.col("id").cast("long").alias("outer"), F.lit(0).cast("long").alias("inner"), "features"))
        return found[0], found[1]


def save_factorisation(model: Factorisation, path: str) -> None:
    """Store the model and its id maps in the new folder ``path``."""
    model.model.save(f"{path}/model")
    if model.users is not None:
        model.users.write.parquet(f"{path}/users")
        model.items.write.parquet(f"{path}/items")


def load_factorisation(spark: SparkSession, path: str, user_col: str = "user_id", item_col: str = "item_id") -> Factorisation:
    model = ALSModel.load(f"{path}/model")
    if not path_exists(spark, f"{path}/users"):
        return Factorisation(model, user_col, item_col)
    return Factorisation(model, user_col, item_col, spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items"))


def _fits_int(ratings: DataFrame, cols: list[str]) -> bool:
    stats = ratings.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    return all(stats[f"lo{i}"] is None or (stats[f"lo{i}"] >= -INT_MAX - 1 and stats[f"hi{i}"] <= INT_MAX)
               for i in range(len(cols)))


def dense_ids(ids: DataFrame, col: str, out: str, stage_path: str) -> DataFrame:
    """(col, out): the distinct values of ``col`` numbered 0.. in order, across partitions."""
    distinct = ids.select(col).distinct().withColumn("_all", F.lit(0))
    numbered = number_within(distinct, "_all", [col], stage_path, out)
    return numbered.select(col, (F.col(out) - 1).cast("int").alias(out))


def fit_als(ratings: DataFrame, rank: int, max_iter: int, reg: float, seed: int = SEED,
            user_col: str = "user_id", item_col: str = "item_id", side_by_side: int = 1,
            user_blocks: int | None = None) -> Factorisation:
    """Explicit-feedback ALS; unknown users or items predict NaN (made NULL by ``score``).

    Ids beyond 32 bits are renumbered first (see ``Factorisation``), with the
    id maps stored under the shared folder.  User and item factors are split
    into at least one block per core of the cluster (Spark's ten on small
    ones), and the fit checkpoints to the shared folder every ten iterations
    so that a long lineage is cut.

    In every iteration a user's factors are sent to each block of items that
    the user rated.  Where ``side_by_side`` fits share the cluster, each takes
    only its share of item blocks: the cores stay busy and less is sent.
    Likewise an item's factors are sent to each block of users, so fewer
    ``user_blocks`` save as much.  Spark draws the first factors block by block:
    another number of them is another random start, as another ``seed`` is.
    """
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    blocks = max(10, spark.sparkContext.defaultParallelism)
    item_blocks = max(1, blocks // side_by_side)

    def als(u: str, i: str) -> ALS:
        return ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol=u, itemCol=i,
                   ratingCol="rating", coldStartStrategy="nan", nonnegative=False,
                   numUserBlocks=user_blocks or blocks, numItemBlocks=item_blocks)

    if _fits_int(ratings, [user_col, item_col]):
        return Factorisation(als(user_col, item_col).fit(ratings), user_col, item_col)
    stage = f"{shared_root(spark)}/chorus/id_maps/{uuid.uuid4().hex}"
    users = dense_ids(ratings, user_col, "_u", f"{stage}/users_sorted")
    items = dense_ids(ratings, item_col, "_i", f"{stage}/items_sorted")
    users.write.parquet(f"{stage}/users")
    items.write.parquet(f"{stage}/items")
    users, items = spark.read.parquet(f"{stage}/users"), spark.read.parquet(f"{stage}/items")
    indexed = ratings.join(users, user_col).join(items, item_col).select("_u", "_i", "rating")
    return Factorisation(als("_u", "_i").fit(indexed), user_col, item_col, users, items)


def score(model: Factorisation, pairs: DataFrame) -> DataFrame:
    """Adds ``prediction`` (double); NULL where the model has no factor."""
    scored = model.transform(pairs)
    return scored.withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction").cast("double")))


def rating_error(scored: DataFrame) -> DataFrame:
    """mse and rmse over scored rows, with n_scored and n_total."""
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    return (scored.agg(F.avg(err).alias("mse"), F.count("prediction").alias("n_scored"),
                       F.count(F.lit(1)).alias("n_total"))
            .select("mse", F.sqrt("mse").alias("rmse"), "n_scored", "n_total"))


def rank_within(df: DataFrame, group: str, score_col: str, tie_col: str, out: str = "rank") -> DataFrame:
    """1-based position within ``group`` by score descending, ties by ``tie_col`` ascending."""
    order = Window.partitionBy(group).orderBy(F.col(score_col).desc(), F.col(tie_col).asc())
    return df.withColumn(out, F.row_number().over(order).cast("int"))


def top_unrated(model: Factorisation, users: DataFrame, rated: DataFrame, catalog: DataFrame, k: int,
                tier: int = 64) -> DataFrame:
    """The k best-scored catalogue items each user has not rated: user_id, rank, item_id, score.

    Every user is scored against every item, in blocks of users by items that also
    get what these users have rated of these items.  A block passes on only the k
    best unrated items of each user, however much a user has rated, so no scores
    are shuffled beyond those.  Within a block ``tier`` users are scored at a time.
    Equal scores are in order of item_id.
    """
    of_users, of_items = model.factors()
    wanted = users.select(F.col("user_id").alias("outer")).distinct()
    seen = rated.select(F.col("user_id").cast("long").alias("outer"), F.col("item_id").cast("long").alias("inner"))
    best = blocks.in_blocks(
        of_users.join(wanted, "outer", "left_semi"),
        of_items.join(catalog.select(F.col("item_id").alias("outer")), "outer", "left_semi"),
        lambda entries: _best_unrated(entries, k, tier), "user_id long, item_id long, score double",
        seen.join(wanted, "outer", "left_semi"), FACTORS)
    return rank_within(best, "user_id", "score", "item_id").filter(F.col("rank") <= k).select("user_id", "rank", "item_id", "score")


#: Users, and items, whose factors one block takes in, about.
FACTORS = 200_000


def _best_unrated(entries: pd.DataFrame, k: int, tier: int) -> Iterator[pd.DataFrame]:
    """The k best unrated items of a block for each of its users."""
    side = entries["side"].to_numpy()
    users, items = (entries[side == s].sort_values("outer") for s in (blocks.LEFT, blocks.RIGHT))
    rated = entries[side == blocks.CELL].sort_values("outer")
    if users.empty or items.empty:
        return
    user_ids, item_ids = users["outer"].to_numpy(), items["outer"].to_numpy()
    u, v = (np.stack(part["features"].to_numpy()).astype(np.float32).T.copy() for part in (users, items))
    item = np.searchsorted(item_ids, rated["inner"]).clip(max=len(item_ids) - 1)
    known = item_ids[item] == rated["inner"].to_numpy()
    rater, item = rated["outer"].to_numpy()[known], item[known]
    for start in range(0, len(user_ids), tier):
        ids = user_ids[start:start + tier]
        score = np.zeros((len(ids), len(item_ids)), np.float32)
        # Summed in the order in which the model predicts: equal factors give equal scores.
        for x, y in zip(u[:, start:start + tier], v):
            score += np.multiply.outer(x, y)
        low, high = np.searchsorted(rater, ids[0]), np.searchsorted(rater, ids[-1], "right")
        row = np.searchsorted(ids, rater[low:high])
        here = ids[row] == rater[low:high]
        score[row[here], item[low:high][here]] = -np.inf
        every = np.arange(len(ids))
        for _ in range(min(k, len(item_ids))):
            top = score.argmax(axis=1)  # the first, so the smallest id, of equal ones
            value = score[every, top]
            left = value > -np.inf
            yield pd.DataFrame({"user_id": ids[left], "item_id": item_ids[top[left]], "score": value[left].astype(float)})
            score[every, top] = -np.inf


def numbered_list(ranked: DataFrame, group: str, name_col: str, out: str = "message") -> DataFrame:
    """One message per group: 'rank. name' lines in rank order."""
    line = F.format_string("%d. %s", F.col("rank"), F.col(name_col))
    lines = F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("line"))))
    return ranked.groupBy(group).agg(F.array_join(F.transform(lines, lambda s: s["line"]), "\n").alias(out))


GRID_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("reg", T.DoubleType()),
    T.StructField("max_iter", T.IntegerType()), T.StructField("validation_rmse", T.DoubleType()),
    T.StructField("n_scored", T.LongType()), T.StructField("n_total", T.LongType()),
    T.StructField("best", T.BooleanType()),
])


#: Fits of a grid search that run side by side.
FITS = 4
#: Ratings that one block of users takes in at most in a grid search, about.
RATINGS = 25_000_000


def tune_als(spark: SparkSession, train: DataFrame, validation: DataFrame,
             ranks=(8, 12), regs=(0.1, 10.0), iters=(10, 20)) -> tuple[DataFrame, Factorisation]:
    """Fit every grid point on ``train``, score ``validation``; the lowest RMSE is best.

    Ties go to the first grid point in (rank, reg, max_iter) order.  Returns
    the grid as a table and the best model, which is not refitted.

    The fits share the cluster, so each cuts users, like items, into its share of
    blocks only; more where a block would take in too many ratings.  All fits have
    the same blocks, and so the same random start for each rank.
    """
    grid = [(rank, float(reg), it) for rank in ranks for reg in regs for it in iters]
    # Every fit shuffles the ratings three times; a user's ratings next to each other take less room then.
    train = train.select("user_id", "item_id", "rating").repartition("user_id").sortWithinPartitions("user_id", "item_id").persist()
    user_blocks = max(max(10, spark.sparkContext.defaultParallelism) // FITS, math.ceil(train.count() / RATINGS))

    def evaluate(point):
        rank, reg, it = point
        model = fit_als(train, rank, it, reg, side_by_side=FITS, user_blocks=user_blocks)
        err = rating_error(score(model, validation)).first()
        return (rank, reg, it, err["rmse"], int(err["n_scored"]), int(err["n_total"])), model

    # The eight fits are independent jobs; running them side by side keeps the executors busy.
    try:
        with ThreadPoolExecutor(max_workers=FITS) as pool:
            fitted = list(pool.map(evaluate, grid))
    finally:
        train.unpersist()
    results = [r for r, _ in fitted]
    models = {r[:3]: m for r, m in fitted}
    finite = [r for r in results if r[3] is not None]
    best = min(finite, key=lambda r: (r[3], r[0], r[1], r[2])) if finite else None
    rows = [(*r, best is not None and r[:3] == best[:3]) for r in results]
    table = spark.createDataFrame(rows, GRID_SCHEMA)
    return table, (models[best[:3]] if best else None)

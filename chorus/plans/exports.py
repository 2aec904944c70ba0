"""Jobs that import exported text files: good lines as typed rows, malformed ones set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import exports as ex
from chorus.session import run_dir
from chorus.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_lines")


def _set_aside(malformed: DataFrame, job: str) -> None:
    malformed.write.parquet(f"{run_dir(malformed.sparkSession, job)}/malformed")


def import_rating_files(spark: SparkSession, root: str) -> DataFrame:
    """Exported ratings with the title that the exported catalogue gives their item."""
    ratings, bad_ratings = ex.parse_ratings(_lines(spark, root))
    catalog, bad_catalog = ex.parse_catalog(_lines(spark, root))
    _set_aside(bad_ratings.unionByName(bad_catalog), "import_rating_files")
    titles = catalog.groupBy("item_id").agg(F.max_by("title", "line_id").alias("title"))
    return ratings.join(titles, "item_id", "left").select("line_id", "user_id", "item_id", "rating", "ts_epoch", "title")


def import_caption_files(spark: SparkSession, root: str) -> DataFrame:
    """Exported photo captions."""
    captions, malformed = ex.parse_captions(_lines(spark, root))
    _set_aside(malformed, "import_caption_files")
    return captions


def import_friend_files(spark: SparkSession, root: str) -> DataFrame:
    """Exported friend lists, one row per line."""
    friends, malformed = ex.parse_friends(_lines(spark, root))
    _set_aside(malformed, "import_friend_files")
    return friends


def import_feature_files(spark: SparkSession, root: str) -> DataFrame:
    """Exported observations: four numbers, null where missing, and the outcome."""
    features, malformed = ex.parse_features(_lines(spark, root))
    _set_aside(malformed, "import_feature_files")
    return features

"""Text formats that social-content data arrives in, read into typed DataFrames, and written back.

Every reader declares its schema; malformed lines are dropped by the parser
mode or set aside by the caller, never guessed at.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus.sources.pictures import write_files


def read_ratings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Rating lines: 'user,item,rating' triples, or 'user::item::rating::epoch[::ignored...]' records."""
    lines = spark.read.text(path).filter(F.length(F.trim("value")) > 0)
    parts = F.split(F.trim("value"), _regex_literal(sep), -1)
    out = lines.select(parts.alias("p")).select(
        F.col("p")[0].try_cast("int").alias("user_id"),
        F.col("p")[1].try_cast("int").alias("item_id"),
        F.col("p")[2].try_cast("double").alias("rating"),
        F.get(F.col("p"), 3).try_cast("long").alias("ts_epoch"),
    )
    return out


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue lines 'item::name::tag|tag' into item_id, name, tags."""
    parts = F.split(F.trim("value"), "::", -1)
    return (spark.read.text(path).filter(F.length(F.trim("value")) > 0)
            .select(parts.alias("p"))
            .select(F.col("p")[0].try_cast("int").alias("item_id"), F.col("p")[1].alias("name"),
                    F.filter(F.split(F.coalesce(F.get(F.col("p"), 2), F.lit("")), r"\|"),
                             lambda t: F.length(t) > 0).alias("tags")))


CATEGORIZED_LAYOUTS = {
    # user:text:category:category_id
    "colon": (":", ["user_id", "text", "category", "category_id"]),
    # user_name;caption;tag;tag_id;link, with a header line
    "semicolon": (";", ["user_name", "caption", "tag", "tag_id", "link"]),
}


def read_categorized_posts(spark: SparkSession, path: str, layout: str = "colon") -> DataFrame:
    """Categorised post lines in one of two layouts; blank lines are skipped.

    The colon layout splits at the first and the last two ':' so that a text
    containing ':' stays whole.
    """
    sep, names = CATEGORIZED_LAYOUTS[layout]
    lines = spark.read.text(path).filter(F.length(F.trim("value")) > 0)
    if layout == "colon":
        rx = r"^([^:]*):(.*):([^:]*):([^:]*)$"
        return lines.select(
            F.regexp_extract("value", rx, 1).try_cast("int").alias("user_id"),
            F.regexp_extract("value", rx, 2).alias("text"),
            F.regexp_extract("value", rx, 3).alias("category"),
            F.regexp_extract("value", rx, 4).try_cast("int").alias("category_id"),
        ).filter(F.col("user_id").isNotNull())
    schema = T.StructType([T.StructField(n, T.IntegerType() if n == "tag_id" else T.StringType()) for n in names])
    return spark.read.schema(schema).option("sep", sep).option("header", True).option("mode", "DROPMALFORMED").csv(path)


def read_adjacency(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """Adjacency lines 'user friend friend ...' into user_id, friends."""
    tokens = F.split(F.trim("value"), r"\s+")
    return (spark.read.text(path).filter(F.length(F.trim("value")) > 0)
            .select(tokens.alias("t"))
            .select(F.col("t")[0].try_cast(id_type).alias("user_id"),
                    F.transform(F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))),
                                lambda x: x.try_cast(id_type)).alias("friends")))


def write_adjacency(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Adjacency lines 'user friend friend ...'; an existing ``path`` is an error unless ``mode`` says otherwise."""
    df.select(F.concat_ws(" ", F.col("user_id").cast("string"),
                          F.array_join(F.col("friends").cast("array<string>"), " ")).alias("value")) \
        .write.mode(mode).text(path)


def read_feature_table(spark: SparkSession, path: str, schema: T.StructType,
                       outcome: str | None = None) -> DataFrame:
    """A CSV with a header into features (every column but the outcome, as doubles) and the outcome.

    The schema is declared by the caller; by default the last column is the
    outcome, as R analyses set it aside.
    """
    df = spark.read.schema(schema).option("header", True).csv(path)
    outcome = outcome or schema.fieldNames()[-1]
    cols = [c for c in schema.fieldNames() if c != outcome]
    return df.select(F.array(*[F.col(c).cast("double") for c in cols]).alias("features"), F.col(outcome))


def read_corpus(spark: SparkSession, root: str, labeled: bool = True, escaped: bool = False) -> DataFrame:
    """One document per file under ``root``: the folder names the label, the file the document.

    Files are read whole (``wholetext``), so a document keeps its line breaks.
    ``escaped``: names are written with percent escapes, as ``write_corpus`` does.
    """
    files = spark.read.text(f"{root.rstrip('/')}/*/*" if labeled else root, wholetext=True)
    parts = F.split(F.col("_metadata.file_path"), "/")
    found = files.select(_url_decode(F.element_at(parts, -1)).alias("doc_id"), _url_decode(F.element_at(parts, -2)).alias("label"),
                         F.col("value").alias("text")).unionByName(_empty_files(spark, root, labeled))
    if escaped:
        found = found.withColumns({name: _url_decode(F.col(name)) for name in ("doc_id", "label")})
    return found if labeled else found.drop("label")


def _empty_files(spark: SparkSession, root: str, labeled: bool) -> DataFrame:
    """The files without content, which Spark's sources skip; every folder is listed by a task."""
    storage, base = fs.FileSystem.from_uri(root)
    folders = [(x.path,) for x in storage.get_file_info(fs.FileSelector(base)) if x.type == fs.FileType.Directory] if labeled else [(base,)]

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, _ = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch["folder"]:
                names = [x.base_name for x in storage.get_file_info(fs.FileSelector(folder))
                         if x.type == fs.FileType.File and x.size == 0 and x.base_name[0] not in "._"]
                yield pd.DataFrame({"doc_id": names, "label": folder.rpartition("/")[2], "text": ""}, dtype="str")

    return spark.createDataFrame(folders, "folder string").mapInPandas(listed, "doc_id string, label string, text string")


def write_corpus(docs: DataFrame, root: str) -> None:
    """Every document's text in a file of its own, in a folder named by its label; a null text is an empty file.

    Characters that can't stand in a file name, and a first ``.`` or ``_``, which
    would hide the file from readers, become percent escapes.
    """

    def name(column: str) -> Column:
        plain = F.replace(F.url_encode(column), F.lit("+"), F.lit("%20"))
        hidden = F.when(plain.startswith("."), "%2E").when(plain.startswith("_"), "%5F")
        return F.when(hidden.isNotNull(), F.concat(hidden, F.substr(plain, F.lit(2)))).otherwise(plain)

    write_files(docs.select(F.concat(name("label"), F.lit("/"), name("doc_id")).alias("name"),
                            F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("content")), root, escape=False)


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """A 'label/*.ext' image tree with Spark's image source; undecodable files are dropped."""
    images = spark.read.format("image").option("dropInvalid", True).load(f"{root.rstrip('/')}/*/*")
    origin = F.col("image.origin")
    parts = F.split(origin, "/")
    return images.select(_url_decode(F.element_at(parts, -1)).alias("image_id"),
                         _url_decode(F.element_at(parts, -2)).alias("label"), "image")


def write_vectors(df: DataFrame, path: str, labeled: bool = False, vec: str = "features",
                  label: str = "label", mode: str = "errorifexists") -> None:
    """One line per vector: values separated by single spaces, optionally prefixed 'label,'."""
    line = F.array_join(F.transform(vec, lambda x: x.cast("string")), " ")
    if labeled:
        line = F.concat_ws(",", F.col(label).cast("string"), line)
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_vectors(spark: SparkSession, path: str, labeled: bool = False) -> DataFrame:
    """Lines of space-separated doubles, optionally 'label,' first, into (label,) features."""
    lines = spark.read.text(path).filter(F.length(F.trim("value")) > 0)
    if labeled:
        parts = F.split(F.trim("value"), ",", 2)
        lines = lines.select(parts[0].try_cast("double").alias("label"), F.trim(parts[1]).alias("value"))
    vec = F.transform(F.split(F.trim("value"), " +"), lambda x: x.try_cast("double")).alias("features")
    return lines.select(*(["label"] if labeled else []), vec)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = True,
                    mode: str = "errorifexists") -> None:
    """Delimited text with the CSV writer's quoting; arrays are joined by spaces."""
    cols = [F.array_join(F.col(f.name).cast("array<string>"), " ").alias(f.name)
            if isinstance(f.dataType, T.ArrayType) else F.col(f.name) for f in df.schema.fields]
    df.select(*cols).write.mode(mode).option("sep", sep).option("header", header).csv(path)


def read_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of text lines landed as files in ``folder``: one row per line, column ``value``."""
    return spark.readStream.text(folder)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def _url_decode(name: Column) -> Column:
    # In a path a plus stands for itself.
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


__all__ = ["read_ratings", "read_catalog", "read_categorized_posts", "read_adjacency", "write_adjacency",
           "read_feature_table", "read_corpus", "write_corpus", "read_images", "write_vectors", "read_vectors",
           "write_delimited", "read_line_stream"]

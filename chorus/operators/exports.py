"""Lines of exported text files, parsed by format; a line that breaks its format is set aside whole.

Every parser takes the table of lines and returns ``(good, malformed)``.
Malformed lines keep their file name and number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"
DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
NUMBER = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# A field in quotes, where '""' stands for one quote, or one that doesn't begin with a quote.
QUOTED_FIELD = r'("(?:[^"]++|"")*+"|(?!")[^;]*+)'


def whole_number(text: Column, kind: str = "long") -> Column:
    """The number that ``text`` writes in digits only, or NULL if it doesn't or is too large for ``kind``."""
    return F.when(text.rlike(DIGITS), text.try_cast(kind))


def _parted(lines: DataFrame, kind: str, is_good: Column) -> tuple[DataFrame, DataFrame]:
    of_kind = lines.filter(F.col("kind") == kind)
    good = F.coalesce(is_good, F.lit(False))
    return of_kind.filter(good), of_kind.filter(~good).select("line_id", "kind", "file_name", "line_no", "line")


def _field(position: int, separator: str) -> Column:
    return F.get(F.split("line", separator, -1), F.lit(position))


def parse_ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """'user::item::rating::epoch seconds'; further fields are ignored."""
    user, item, seconds = (whole_number(_field(k, "::")) for k in (0, 1, 3))
    rating = F.when(_field(2, "::").rlike(DECIMAL), _field(2, "::").try_cast("double"))
    good, malformed = _parted(lines, "ratings", user.isNotNull() & item.isNotNull() & rating.isNotNull() & seconds.isNotNull())
    return good.select("line_id", user.alias("user_id"), item.alias("item_id"), rating.alias("rating"), seconds.alias("ts_epoch")), malformed


def parse_catalog(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """'item::title'; further fields are ignored."""
    item, title = whole_number(_field(0, "::")), _field(1, "::")
    good, malformed = _parted(lines, "catalog", item.isNotNull() & title.isNotNull())
    return good.select("line_id", item.alias("item_id"), title.alias("title")), malformed


def parse_friends(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A user and then their friends, parted by one or more spaces."""
    ids = F.filter(F.split("line", " ", -1), lambda x: x != "")
    good, malformed = _parted(lines, "friends", (F.size(ids) > 0) & F.forall(ids, lambda x: whole_number(x).isNotNull()))
    numbers = F.transform(ids, lambda x: x.try_cast("long"))
    return good.select("line_id", numbers[0].alias("user_id"), F.slice(numbers, F.lit(2), F.size(numbers)).alias("friends")), malformed


def parse_features(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Four numbers, each may be missing, and an outcome, parted by commas, under a header."""
    fields = F.split("line", ",", -1)
    numbers = F.slice(fields, 1, 4)

    def missing(x: Column) -> Column:
        return x.isin("", "NA")

    good, malformed = _parted(lines.filter("line_no <> 1"), "features",
                              (F.size(fields) == 5) & F.forall(numbers, lambda x: missing(x) | x.rlike(NUMBER)))
    values = F.transform(numbers, lambda x: F.when(~missing(x), F.trim(x).try_cast("double")))
    return good.select("line_id", values.alias("features"), fields[4].alias("outcome")), malformed


def parse_captions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User name, caption, tag, tag id and link, parted by ';' and quoted where need be, under a header."""
    record = r"(?s)^" + ";".join([QUOTED_FIELD] * 5) + r"\z"

    def field(k: int) -> Column:
        raw = F.regexp_extract("line", record, k)
        inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
        return F.when(raw.startswith('"'), inner).otherwise(raw)

    good, malformed = _parted(lines.filter("line_no <> 1"), "captions",
                              F.col("line").rlike(record) & whole_number(field(4), "int").isNotNull())
    return good.select("line_id", field(1).alias("user_name"), field(2).alias("caption"), field(3).alias("tag"),
                       whole_number(field(4), "int").alias("tag_id"), field(5).alias("link")), malformed

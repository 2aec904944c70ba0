"""Base64 payload lines, as images travel to a streaming classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard base64: groups of four alphabet characters, '=' padding only at the end.
BASE64_LINE = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def encode_payload(content: str | Column) -> Column:
    """Bytes to one standard base64 line, with no line breaks."""
    c = F.col(content) if isinstance(content, str) else content
    return F.regexp_replace(F.base64(c), r"[\r\n]", "")


def decode_payloads(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keeps lines that are valid standard base64 of at least one byte; adds ``content``."""
    valid = F.col(value).rlike(BASE64_LINE) & (F.length(value) > 0)
    decoded = lines.filter(valid).withColumn("content", F.unbase64(F.col(value)))
    return decoded.filter(F.length("content") > 0)

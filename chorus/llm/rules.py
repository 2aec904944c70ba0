"""Quality rules over documents, tried in the order that rejects most for the least work.

The basic figures are counted for every document.  Further rules are tried one
after another until one rejects the document.  Their order follows what they
cost and reject on a sample; it changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.stage import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Documents on which the rules are timed, about.
SAMPLE_DOCS = 2_000


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a condition on the columns ``text``, ``words``, ``lines`` and the basic figures."""

    name: str
    rejects: Callable[[], Column]


def _letters_share(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern)) / F.greatest(F.col("word_chars"), F.lit(1))


RULES = (
    Rule("symbols", lambda: F.col("n_symbols") * 10 > F.col("n_words")),
    Rule("word length", lambda: ~(F.col("word_chars") / F.greatest("n_words", F.lit(1))).between(2, 15)),
    Rule("repeated lines", lambda: (F.col("n_dup_lines") > 3) & (F.col("n_dup_lines") * 10 > F.size("lines") * 4)),
    Rule("capitals", lambda: _letters_share(r"\p{Lu}") > 0.3),
    Rule("few letters", lambda: _letters_share(r"\p{L}") < 0.5),
    Rule("few distinct words", lambda: F.size(F.array_distinct("words")) * 8 < F.least("n_words", F.lit(1000))),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words() -> Column:
    """Words in three-word runs that the text has more than once.

    Only a text with equal runs is looked at further: each run becomes a number
    with its hash in the upper bits and its place in the lower ones, and sorting
    puts equal runs side by side.
    """
    last = F.col("n_words").cast("int") - 3
    bits = F.col("place_bits")
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))

    def starts(packed: Column) -> Column:
        def repeated(x: Column, k: Column) -> Column:
            own = F.call_function("shiftright", x, bits)
            return own.eqNullSafe(F.call_function("shiftright", F.get(packed, k - 1), bits)) | own.eqNullSafe(
                F.call_function("shiftright", F.get(packed, k + 1), bits))

        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.transform(F.filter(packed, repeated), lambda x: x.bitwiseAND(mask))

    def covered(hashes: Column) -> Column:
        packed = F.sort_array(F.transform(
            hashes, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long"))))
        words = F.flatten(F.transform(_let(packed, starts), lambda i: F.array(i, i + 1, i + 2)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.size(F.array_distinct(words)))

    return F.when(last > 0, _let(runs, covered)).otherwise(0).cast("long")


def text_figures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``text``, ``words``, ``lines`` and the basic figures of every document; null counts as empty."""
    split = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    split = split.withColumn("words", F.array_remove(F.split("text", SPACE + "+"), ""))
    split = split.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    counted = split.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.bin(F.size("words"))).alias("place_bits"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    return counted.withColumn("n_repeat_words", _repeated_words()).drop("place_bits")


def ordered_rules(figures: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by rejected documents per second on ``figures``, a small stored table."""
    def seconds(condition: Column) -> tuple[float, int]:
        begin = time.perf_counter()
        rejected = figures.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - begin, rejected

    idle, _ = seconds(F.col("n_words") < 0)
    worth = {}
    for rule in rules:
        cost, rejected = seconds(rule.rejects())
        worth[rule.name] = (rejected + 0.5) / max(cost - idle, 1e-3)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def checked_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    rules: tuple[Rule, ...] = RULES, sample_docs: int = SAMPLE_DOCS,
) -> DataFrame:
    """The figures and the verdict for every document.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or more than half of
    them in repeated three-word runs), ``kept`` and ``rejected_by``, the first
    rule that rejected the document.  A null or empty text fails by its length.
    """
    total = docs.count()
    sample = docs.select(id_col, text_col).sample(min(1.0, sample_docs / max(total, 1)), seed=7)
    order = ordered_rules(stored(text_figures(sample, id_col, text_col), "rule_sample", narrow=True), rules)

    figures = text_figures(docs, id_col, text_col)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    verdict = F.when(failed, F.lit("basic figures"))
    for rule in order:
        verdict = verdict.when(rule.rejects(), F.lit(rule.name))
    return figures.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), verdict.alias("rejected_by")).withColumn("kept", F.col("rejected_by").isNull())

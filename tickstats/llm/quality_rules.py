"""Rule-based quality filter: one table of thresholds compiled into one projection.

Every measure is a built-in Spark expression over a text, so the whole filter is
a single pass without user functions or shuffles.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.storage import read_collection

WHITE_SPACE = " \t\n\x0b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

# Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish and Polish.
STOP_WORDS = (
    "the and of to in is that it for on with as was are be this by from "
    "der die das und den von mit ist im nicht ein eine auf für sich dem des zu "
    "le la les de des et en un une du que qui dans pour par sur au est "
    "el los las y del se con por su para una al lo es "
    "il di che non per sono della gli ho o os as não um uma do da em com mais "
    "het een van ik te dat niet zijn voor op och att det som på är av för inte "
    "nie się na jest że i w z to jak"
).split()


class Rule(NamedTuple):
    """A text passes when ``least <= measure <= most``; a missing bound is open, and so is a NULL measure."""

    measure: str
    least: float | None = None
    most: float | None = None


# Ratios are shares of words, of characters in words, or of lines with a word.
DEFAULT_RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", most=0.3),
    Rule("shouted_share", most=0.6),
    Rule("stop_word_share", least=0.02),
    Rule("dup_line_share", most=0.5),
    Rule("repeat_word_share", most=0.5),
)


def _repeated_windows(hashes: str) -> Column:
    """Words covered by the three-word windows whose hash occurs more than once.

    Sorting (hash, position) pairs puts equal windows side by side; each repeated
    window then adds the words up to the next repeated one, three at most.
    """
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # A one-element array binds an intermediate list to a name, so that it is built once for a text.
    again = F.transform(
        F.array(pairs),
        lambda p: F.sort_array(
            F.transform(
                F.filter(
                    p,
                    lambda x, k: F.get(p, k - 1)["h"].eqNullSafe(x["h"]) | F.get(p, k + 1)["h"].eqNullSafe(x["h"]),
                ),
                lambda x: x["i"],
            )
        ),
    )
    covered = F.transform(
        again,
        lambda at: F.aggregate(
            F.transform(at, lambda x, k: F.least(F.coalesce(F.get(at, k + 1) - x, F.lit(3)), F.lit(3))),
            F.lit(0),
            lambda total, n: total + n,
        ),
    )
    return F.get(covered, F.lit(0))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every whole text; a NULL text has no words."""
    text = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = F.filter(F.split("text", WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    split = text.select(
        "doc_id",
        words.alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
    )
    windows = F.transform(
        F.slice("words", F.lit(3), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(F.get("words", i), F.get("words", i + 1), w),
    )
    split = split.select("*", windows.alias("windows"), F.array_join("words", "").alias("letters"))
    repeats = F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(_repeated_windows("windows"))
    stops = F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))
    counts = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length("letters").cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(stops).alias("n_stop_words"),
        F.length(F.regexp_replace("letters", r"[^\p{Lu}]+", "")).alias("n_capitals"),
        F.length(F.regexp_replace("letters", r"[\P{L}\p{IsLatin}]+", "")).alias("n_other_script"),
    )
    of = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.select(
        "*",
        of("word_chars", "n_words").alias("mean_word_chars"),
        of("n_symbols", "n_words").alias("symbols_per_word"),
        of("n_capitals", "word_chars").alias("shouted_share"),
        # The stop words say nothing about texts in other scripts.
        F.when(F.col("n_other_script") * 2 <= F.col("word_chars"), of("n_stop_words", "n_words")).alias("stop_word_share"),
        of("n_dup_lines", "n_lines").alias("dup_line_share"),
        of("n_repeat_words", "n_words").alias("repeat_word_share"),
    )


def compile_rules(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The verdict of all rules, and the list of the measures that fail, as two columns."""
    fails = []
    for rule in rules:
        value = F.col(rule.measure)
        outside = F.lit(False)
        if rule.least is not None:
            outside |= value < rule.least
        if rule.most is not None:
            outside |= value > rule.most
        fails.append(F.when(outside, F.lit(rule.measure)))
    failed = F.array_compact(F.array(*fails)) if fails else F.array().cast("array<string>")
    return F.size(failed) == 0, failed


def quality_filter(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Measures and verdict of every document: ``kept`` and the ``failed`` measures.

    ``base_failed`` marks texts under 50 words, or with more than half of their
    words in repeated three-word windows; they are never kept.  Empty and NULL
    texts fail it.  An empty table gives an empty result.
    """
    passes, failed = compile_rules(rules)
    base = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return measured(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & passes).alias("kept"), failed.alias("failed"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and say which pass the quality rules."""
    return quality_filter(read_collection(spark, data_dir, "documents"))

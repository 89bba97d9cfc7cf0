"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on are be this by from or an "
    "le la les de des du un une et en que qui est dans pour pas sur au avec ce "
    "der die das und ist den von zu mit nicht ein eine auf für im dem sich "
    "el los las y es por con para del se no su al como"
).split()


class Rule(NamedTuple):
    """A document passes if ``measure`` (SQL over the measures) lies from ``low`` to ``high``; null sets no limit."""

    name: str
    measure: str
    low: float | None
    high: float | None


RULES = [
    Rule("word length", "try_divide(word_chars, n_words)", 2.5, 12),
    Rule("symbols per word", "try_divide(n_symbols, n_words)", None, 0.1),
    # One more stop word than counted, so that a few dozen words without any still pass.
    Rule("words per stop word", "n_words / (n_stop_words + 1)", None, 50),
    Rule("repeated lines", "try_divide(n_dup_lines, n_lines)", None, 0.5),
]


def measured(docs: DataFrame, window: int = 5) -> DataFrame:
    """``doc_id`` and the measures of each row's whole text.

    ``n_words, word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` with a word, ``n_dup_lines`` that equal an
    earlier line, ``n_repeat_words`` inside runs of ``window`` words that the
    text has more than once, and ``n_stop_words``. A null text has no words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim("text", F.lit(_SPACE))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", "text",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "").alias("lines"),
    )
    starts = F.when(F.size("words") >= window, F.sequence(F.lit(1), F.size("words") - (window - 1))).otherwise(F.array().cast("array<int>"))
    found = found.withColumn("runs", F.transform(starts, lambda i: F.array_join(F.slice("words", i, window), " ")))
    # Only texts that repeat a run have their runs sorted, which brings equal ones together.
    places = F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    found = found.withColumn("sorted", F.when(repeats, F.sort_array(places)))
    same = F.transform("sorted", lambda x, i: F.when((x["run"] == F.get("sorted", i - 1)["run"]) | (x["run"] == F.get("sorted", i + 1)["run"]), x["at"]))
    found = found.withColumn("repeated", F.sort_array(F.filter(same, lambda at: at.isNotNull())))
    covered = F.transform("repeated", lambda at, i: F.least(F.lit(window), F.coalesce(F.get("repeated", i + 1) - at, F.lit(window))))
    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def judged(measures: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``measures`` with ``failed_rules``: the names of the rules that a document breaks.

    A measure without a value, such as a share of no words, breaks its rule.
    """
    broken = []
    for rule in rules:
        value = F.expr(rule.measure)
        passes = F.lit(True)
        if rule.low is not None:
            passes &= value >= rule.low
        if rule.high is not None:
            passes &= value <= rule.high
        broken.append(F.when(~F.coalesce(passes, F.lit(False)), F.lit(rule.name)))
    return measures.withColumn("failed_rules", F.filter(F.array(*broken), lambda name: name.isNotNull()))

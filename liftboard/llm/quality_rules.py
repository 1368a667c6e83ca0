"""Readable quality rules learned from labelled statistics of texts.

A decision list is an ordered list of rules, each a conjunction of thresholds
such as ``symbol_share >= 0.12 and n_words >= 40``; the first rule that holds
decides. It is learned by sequential covering: a rule is grown on two thirds of
the labelled rows by adding the condition with the best gain, pruned on the
other third by dropping final conditions that don't help there, and the rows it
covers are set aside before the next one is grown.

Everything here is DataFrame expressions: the statistics are computed in one
pass over the texts, a learning step is one aggregate over the small table of
statistics, and the list ends up as a CASE expression. Only counts, as many as
there are candidate conditions, reach the program that drives the job.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.session import run_dir, table_path

WHITE_SPACE = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Statistics that rules may use: none depends on how many texts there are.
FEATURES = ("symbol_share", "shout_share", "capital_share", "repeat_share", "line_repeat_share", "word_length", "n_words")
QUANTILES = [k / 16 for k in range(1, 16)]
MOST_RULES = 8
MOST_CONDITIONS = 3
#: A rule must be right this often, and cover this share of the rows it is for.
LEAST_PRECISION = 0.9
LEAST_SHARE = 0.01


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _removed(text: Column, characters: str) -> Column:
    """Number of ``characters`` in the text."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the hashes of all windows in order."""

    def covered(pairs: Column) -> Column:
        # Equal windows are neighbours here; what is left are the places of those with an equal.
        twice = F.filter(
            pairs,
            lambda p, k: ((k > 0) & (F.get(pairs, k - 1)["window"] == p["window"]))
            | F.coalesce(F.get(pairs, k + 1)["window"] == p["window"], F.lit(False)),
        )
        places = F.sort_array(F.transform(twice, lambda p: p["place"]))
        return _let(
            places,
            lambda at: F.aggregate(
                F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    pairs = F.sort_array(F.transform(windows, lambda w, k: F.struct(w.alias("window"), k.alias("place"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(_let(pairs, covered))


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and statistics of each text, one row per input row.

    Words are parted by ASCII white space. n_words, word_chars, n_symbols,
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words in five-word windows found twice or more) are counts;
    the rest are shares and means made from them. Null counts as an empty text.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    rows = documents.select(
        "doc_id",
        (F.length(text) - _removed(text, " " + WHITE_SPACE)).cast("long").alias("word_chars"),
        _removed(text, SYMBOLS).cast("long").alias("n_symbols"),
        _removed(text, "!?").alias("n_shouts"),
        F.length(F.regexp_replace(text, "[^A-ZÀ-ÖØ-Þ]+", "")).alias("n_capitals"),
        F.filter(F.split(text, "\n"), lambda x: F.trim(F.translate(x, WHITE_SPACE, "")) != "").alias("lines"),
        F.transform(F.array_remove(F.split(spaced, " "), ""), lambda w: F.xxhash64(w)).alias("words"),
    )
    last = F.size("words") - WINDOW
    windows = _let(
        F.col("words"),
        lambda w: F.transform(F.sequence(F.lit(0), last), lambda k: F.xxhash64(*(F.get(w, k + i) for i in range(WINDOW)))),
    )
    counts = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(last < 1, F.lit(0).cast("long")).otherwise(_let(windows, _repeated_words)).alias("n_repeat_words"),
        "n_shouts",
        "n_capitals",
        F.size("lines").alias("n_lines"),
    )
    share = lambda part, whole: F.col(part) / F.greatest(F.lit(1), F.col(whole))
    return counts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_shouts", "word_chars").alias("shout_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("line_repeat_share"),
        share("word_chars", "n_words").alias("word_length"),
    )


@dataclass(frozen=True)
class Condition:
    """``feature`` is at least the threshold, or at most if ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """If all conditions hold, the text is good or not."""

    conditions: tuple[Condition, ...]
    good: bool

    def column(self) -> Column:
        out = self.conditions[0].column()
        for condition in self.conditions[1:]:
            out = out & condition.column()
        return out

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions)) + (" then keep" if self.good else " then reject")


def decision(rules: list[Rule], otherwise: bool = True) -> Column:
    """The decision list as one expression over the statistics."""
    out = F.lit(otherwise)
    for rule in reversed(rules):
        out = F.when(rule.column(), F.lit(rule.good)).otherwise(out)
    return out


def _counts(rows: DataFrame, conditions: list[Column]) -> list[tuple[int, int]]:
    """Rows for which each condition holds: those with the target label, and the others."""
    sums = [
        F.count_if(c & (F.col("target") if t else ~F.col("target"))).alias(f"c{k}_{t}")
        for k, c in enumerate(conditions)
        for t in (1, 0)
    ]
    found = rows.agg(*sums).first()
    return [(found[2 * k], found[2 * k + 1]) for k in range(len(conditions))]


def _precision(hits: int, misses: int) -> float:
    return (hits + 1) / (hits + misses + 2)


def _grow(rows: DataFrame, candidates: list[Condition], least: int) -> tuple[Condition, ...]:
    """Add the condition of best gain until the rule is pure or long enough.

    The gain is FOIL's: rows of the target that stay covered, times the bits
    by which the rule's precision improves.
    """
    chosen: tuple[Condition, ...] = ()
    hits, misses = _counts(rows, [F.lit(True)])[0]
    while misses and len(chosen) < MOST_CONDITIONS:
        so_far = Rule(chosen, True).column() if chosen else F.lit(True)
        found = _counts(rows, [so_far & c.column() for c in candidates])
        gain, k = max(
            (h * (math.log2(_precision(h, m)) - math.log2(_precision(hits, misses))) if h >= least else 0.0, -k)
            for k, (h, m) in enumerate(found)
        )
        if gain <= 0:
            break
        chosen, (hits, misses) = (*chosen, candidates[-k]), found[-k]
    return chosen


def _prune(rows: DataFrame, conditions: tuple[Condition, ...]) -> tuple[tuple[Condition, ...], int, int]:
    """The beginning of a rule that does best on rows it was not grown on, and its hits and misses there."""
    parts = [conditions[:k] for k in range(1, len(conditions) + 1)]
    found = _counts(rows, [Rule(p, True).column() for p in parts])
    worth = [(h - m) / (h + m) if h + m else -1.0 for h, m in found]
    best = worth.index(max(worth))
    return parts[best], *found[best]


def learn_rules(statistics: DataFrame) -> list[Rule]:
    """A decision list that rejects poor texts, from rows of FEATURES and a boolean ``good``.

    Rows whose label is null are not used. Rules are learned for the rarer
    label's texts, the poor ones; texts that no rule covers are kept. With no
    poor rows, or none that a rule can tell apart, the list is empty.
    """
    rows = statistics.where("good is not null").withColumn("target", ~F.col("good"))
    n = rows.agg(F.count_if("target")).first()[0]
    if not n:
        return []
    # Thresholds come from both labels' quantiles, so that a rare label is resolved as finely.
    cuts = rows.groupBy("target").agg(*(F.percentile_approx(f, QUANTILES, 1000).alias(f) for f in FEATURES)).collect()
    candidates = [
        Condition(f, above, float(x)) for f in FEATURES for x in sorted({x for row in cuts for x in row[f]}) for above in (True, False)
    ]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    rules: list[Rule] = []
    least = max(1, int(LEAST_SHARE * n))
    while len(rules) < MOST_RULES:
        left = rows.where(~Rule(rules[-1].conditions, True).column()) if rules else rows
        conditions = _grow(left.where(part != 0), candidates, least)
        if not conditions:
            break
        conditions, hits, misses = _prune(left.where(part == 0), conditions)
        if _precision(hits, misses) < LEAST_PRECISION and hits < 9 * misses or not hits:
            break
        rules.append(Rule(conditions, False))
        rows = left
    return rules


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every text and whether the rules learned from ``labels`` (doc_id, quality 0 or 1) keep it.

    The statistics are written to the shared folder and read again for learning
    and judging, so each text is read once.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "text_statistics")
    paths = [os.path.join(folder, name) for name in ("statistics", "labelled")]
    text_statistics(documents).write.parquet(paths[0])
    statistics = spark.read.parquet(paths[0])
    labels = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    statistics.join(labels, "doc_id").select("doc_id", "good", *FEATURES).write.parquet(paths[1])
    rules = learn_rules(spark.read.parquet(paths[1]))
    return statistics.withColumn("good", decision(rules))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Basic counts of every document, whether it fails the basic limits, and whether it is kept."""
    judged = judge_documents(
        spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "labels"))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*counts, failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"))

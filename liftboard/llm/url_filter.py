"""Allow or block page addresses: listed rules first, a learned score for the rest.

Names such as ``cheapwatches`` say little until they are split. The splitter is
a unigram model: among all ways to cut a name into words, it takes the most
likely one, found letter by letter (Viterbi). Word counts come from the pages
themselves. A multinomial naive Bayes model then scores the words of host and
path; it learns from the addresses that the rules decide.

Counting, splitting and scoring work on distinct names and joined tables, so
neither the vocabulary nor the model has to fit in one machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.session import table_path

#: Words in host names are looked up with up to this many letters; no label of a valid host name is longer.
LONGEST_WORD = 63
#: An unknown word of n letters is taken to be as likely as 1 / (all words * 10 ** n).
UNKNOWN = math.log(10)

Rule = tuple[str, str, str]

# The list in force: verdict, host and beginning of the path.
RULES: tuple[Rule, ...] = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Iterable[Rule] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as host and path in one string, and its verdict; both null if none fits.

    A rule fits its host and all subdomains if the path begins with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(what)).otherwise(verdict)
    return name, verdict


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """Lower-case runs of letters in ``column``, without HTML tags, and how often each occurs."""
    words = F.split(F.lower(F.regexp_replace(column, "<[^>]*>", " ")), r"[^\p{L}]+")
    return texts.select(F.explode(words).alias("word")).where("word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def best_split(name: str, scores: dict[str, float], total: float) -> list[str]:
    """The most likely words whose letters make up ``name``."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = (
            (best[start][0] + scores.get(name[start:end], -total - UNKNOWN * (end - start)), start)
            for start in range(max(0, end - LONGEST_WORD), end)
        )
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """name and its words, for each distinct ``name``, by word ``counts`` (word, n).

    Only counts of pieces of the name are fetched: at most LONGEST_WORD for each
    letter. Null and empty names are left out.
    """
    names = names.select("name").where("name != ''").distinct()
    start = F.sequence(F.lit(1), F.length("name"))
    pieces = F.flatten(
        F.transform(start, lambda k: F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - k + 1)), lambda n: F.substring("name", k, n)))
    )
    total = counts.agg(F.coalesce(F.log(F.sum("n")), F.lit(0.0)).alias("total"))
    known = (
        names.select("name", F.explode(F.array_distinct(pieces)).alias("word"))
        .join(counts, "word")
        .groupBy("name")
        .agg(F.collect_list("word").alias("words"), F.collect_list(F.log("n")).alias("logs"))
    )

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, words: pd.Series, logs: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(
            [
                best_split(n, {} if w is None else {x: y - t for x, y in zip(w, v)}, t)
                for n, w, v, t in zip(name, words, logs, total)
            ]
        )

    # The total is one row.
    return names.join(known, "name", "left").join(F.broadcast(total)).select("name", split("name", "words", "logs", "total").alias("words"))


def address_tokens(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """host, path and their tokens, for each distinct pair: words of host names, and words and numbers of the path.

    Tokens tell host and path apart; all numbers are one token.
    """
    addresses = pages.select("host", "path").distinct()
    labels = F.array_compact(F.split("host", r"[^\p{L}]+"))
    hosts = addresses.select("host").distinct()
    split = split_names(hosts.select(F.explode(labels).alias("name")), counts)
    by_host = (
        hosts.select("host", F.explode(labels).alias("name"))
        .join(split, "name")
        .groupBy("host")
        .agg(F.transform(F.flatten(F.collect_list("words")), lambda w: F.concat(F.lit("host:"), w)).alias("host_tokens"))
    )
    parts = F.filter(F.split(F.lower("path"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    path_tokens = F.transform(parts, lambda w: F.concat(F.lit("path:"), F.regexp_replace(w, r"\p{N}+", "0")))
    none = F.array().cast("array<string>")
    return addresses.join(by_host, "host", "left").select(
        "host", "path", F.concat(F.coalesce("host_tokens", none), path_tokens).alias("tokens")
    )


def block_odds(tokens: DataFrame, decided: DataFrame) -> DataFrame:
    """host, path and the naive Bayes log odds that the address is to be blocked.

    ``decided`` has host, path, verdict and how many pages have them. Counts are
    smoothed by one. Tokens that no decided address has are left out of the score.
    """
    blocked = F.when(F.col("verdict") == "block", F.col("pages")).otherwise(0)
    allowed = F.when(F.col("verdict") == "allow", F.col("pages")).otherwise(0)
    seen = (
        tokens.join(decided, ["host", "path"])
        .select(blocked.alias("blocked"), allowed.alias("allowed"), F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    )
    sums = seen.agg(F.sum("blocked").alias("all_blocked"), F.sum("allowed").alias("all_allowed"), F.count("token").alias("size"))
    prior = decided.agg(F.log((F.coalesce(F.sum(blocked), F.lit(0)) + 1) / (F.coalesce(F.sum(allowed), F.lit(0)) + 1)).alias("prior"))
    weights = seen.join(F.broadcast(sums)).select(
        "token",
        F.log((F.col("blocked") + 1) / (F.col("all_blocked") + F.col("size")) * (F.col("all_allowed") + F.col("size")) / (F.col("allowed") + 1)).alias("weight"),
    )
    scores = tokens.select("host", "path", F.explode("tokens").alias("token")).join(weights, "token").groupBy("host", "path").agg(F.sum("weight").alias("score"))
    return (
        tokens.select("host", "path")
        .join(scores, ["host", "path"], "left")
        .join(F.broadcast(prior))
        .select("host", "path", (F.coalesce("score", F.lit(0.0)) + F.col("prior")).alias("odds"))
    )


def judge_addresses(pages: DataFrame, counts: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and odds of every page (page_id, url), one row per input row.

    The longest fitting rule decides; other addresses are blocked if their log
    odds are above 0, and odds is null where a rule decides. A null url, or one
    without ``://``, has an empty host and path.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), tuple(rules))
    rows = rows.withColumns({"rule": rule, "verdict": verdict})
    decided = rows.where("verdict is not null").groupBy("host", "path", "verdict").agg(F.count(F.lit(1)).alias("pages"))
    odds = block_odds(address_tokens(rows, counts), decided)
    learned = rows.where("verdict is null").drop("verdict").join(odds, ["host", "path"])
    columns = ["page_id", "host", "path", "rule", "verdict", "odds"]
    return (
        rows.where("verdict is not null")
        .withColumn("odds", F.lit(None).cast("double"))
        .select(columns)
        .unionAll(learned.withColumn("verdict", F.when(F.col("odds") > 0, "block").otherwise("allow")).select(columns))
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that says so, if any."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return judge_addresses(pages, word_counts(pages, "html"))

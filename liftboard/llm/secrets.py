"""Secrets in texts: regular expressions that only run where a trigram index allows.

Texts are scanned where they are read, without a shuffle. Each run of texts gets
an inverted index from the trigrams that the rules ask for to the texts having
them. A rule's Boolean trigram query is answered by intersecting and uniting
those postings, and its regular expression then verifies the candidates. Rules
without mandatory trigrams, such as long hexadecimal strings, read every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.llm.trigram_rules import Clause, trigram_query
from liftboard.llm.words import LOWER, text_slices
from liftboard.session import table_path

SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Published formats of further credentials.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES


class _Scanner:
    def __init__(self, rules: tuple[SecretRule, ...]):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern, re.ASCII)) for r in rules]
        wanted = sorted({t for _, _, query in self.rules for clause in query for part in clause for t in part})
        self.slots = {t: k + 1 for k, t in enumerate(wanted)}
        self.table = np.zeros(1 << 24, np.int16)
        self.table[[int.from_bytes(t) for t in wanted]] = range(1, len(wanted) + 1)

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """For each wanted trigram, at its slot, the texts that have it, ascending."""
        data = LOWER[data].astype(np.int32)
        slot = self.table[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]] if len(data) > 2 else np.zeros(0, int)
        at = np.flatnonzero(slot)
        text = np.searchsorted(offsets, at, "right") - 1
        pairs = np.unique((slot[at].astype(np.int64) << 32) | text)
        limits = np.searchsorted(pairs, np.arange(1, len(self.slots) + 2) << 32)
        return [np.zeros(0, np.int64), *np.split(pairs & 0xFFFFFFFF, limits[:-1])[1:]]

    def candidates(self, query: list[Clause], postings: list[np.ndarray]) -> np.ndarray:
        """The texts that satisfy a query with at least one clause."""
        clauses = (
            reduce(np.union1d, (
                reduce(np.intersect1d, sorted((postings[self.slots[t]] for t in part), key=len)) for part in clause
            ))
            for clause in query
        )
        return reduce(np.intersect1d, clauses)

    def spans(self, column: pa.Array) -> list[list[tuple[str, int, int]]]:
        texts, found = column.to_pylist(), [[] for _ in range(len(column))]
        for row, data, offsets in text_slices(column):
            postings = self.postings(data, offsets)
            for order, (rule, pattern, query) in enumerate(self.rules):
                rows = self.candidates(query, postings) if query else range(len(offsets) - 1)
                for k in rows:
                    for m in pattern.finditer(texts[row + k] or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[row + k].append((m.start(), order, m.end()))
        return [[(self.rules[k][0].kind, a, b) for a, k, b in sorted(x)] for x in found]


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """doc_id and the spans of secrets in each text, by start and then by order of the rules.

    Spans count characters and exclude their end. Matches of one rule never
    overlap, those of different rules may. There is one row per input row; a
    null or empty text has no spans.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(rules)
        for batch in batches:
            spans = pa.array(scanner.spans(batch.column("text")), _SPAN_TYPE)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], names=["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, spans {SPANS}")


def mask_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = RULES, mask: str = "*") -> DataFrame:
    """``documents`` with every character of a secret replaced by ``mask``; lengths stay the same.

    Null and empty texts, repeated rows and all other columns stay as they are.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(rules)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            for row, spans in enumerate(scanner.spans(batch.column(at))):
                text, pieces, at_char = texts[row], [], 0
                for start, end in sorted((start, end) for _, start, end in spans):
                    start = max(start, at_char)
                    if end > start:
                        pieces += [text[at_char:start], mask * (end - start)]
                        at_char = end
                if pieces:
                    texts[row] = "".join([*pieces, text[at_char:]])
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(scan, documents.schema)


def _joined(spans: Column) -> Column:
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds and the places of all."""
    found = find_secrets(spark.read.parquet(table_path(folder, "documents")))
    return found.select(
        "doc_id",
        *(F.size(_of_kinds(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES),
        F.sha2(_joined(_of_kinds(*(r.kind for r in BASE_RULES))), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )

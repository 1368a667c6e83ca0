"""The main text of web pages, found through the template that the pages of a host share.

Elements of pages that come from one template occur together: on every page of the
host as often as each other. For each host, elements are therefore grouped by their
occurrence vector, the number of times they occur on each page. A group whose
elements hang below one place is a part of the template, and parts nest in each
other. What fills the template's elements differs from page to page; text that is
the same on all pages is the template's own. The element with the article is chosen
once for the host, from what it is called and how much text fills it on all pages.

Vectors are added up as hashes, so that a host with a third of all pages is counted
in many tasks, and only a few rows for each host meet in one. Pages without any of
their host's elements are judged by themselves.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.llm.page_outline import ARTICLE, FRAME, HEADER, MAIN, TITLE, Page, Reader
from liftboard.session import run_dir, table_path

# Vectors are hashes modulo this prime.
_PRIME = (1 << 61) - 1
# Elements on fewer of a host's pages than one in RARE are no part of its template.
RARE = 20
# Text that stands on so many pages, and on all that have its element, belongs to the template.
SAME_TEXT_PAGES = 10
# An element is entered if this share of the text around it is inside.
MOST = 0.6

ELEMENTS = "host string, path long, parent long, kind int, vector long, pages long, count long, letters long, low long, high long"
TEMPLATE = "host string, roots array<long>, fixed array<long>"


class Part(NamedTuple):
    """An element over all pages of a host: vector, pages and times it occurs, letters in it, least and greatest hash of its text."""

    path: int
    parent: int
    kind: int
    vector: int
    pages: int
    count: int
    letters: int
    low: int
    high: int


def page_parts(page: Page, key: int) -> Iterator[Part]:
    """The elements of one page; letters in links and around the article don't count."""
    letters, digests = [0] * len(page.elements), [0] * len(page.elements)
    for element, linked, text in page.blocks:
        if page.elements[element].kind != FRAME:
            letters[element] += 0 if linked else len(text)
            digests[element] = crc32(text.encode("utf-8", "replace"), digests[element])
    for k in range(len(page.elements) - 1, 0, -1):
        above = page.elements[k].parent
        letters[above] += letters[k]
        digests[above] = (digests[above] * 31 + digests[k]) % _PRIME
    for (path, above, kind), n, size, digest in zip(page.elements, page.counts, letters, digests):
        yield Part(path, page.elements[above].path if path else -1, kind, key * n % _PRIME, 1, n, size, digest, digest)


def outermost_first(parts: list[Part]) -> list[Part]:
    """The ``parts``, each after the one around it."""
    below, known = defaultdict(list), {p.path for p in parts}
    for part in parts:
        below[part.parent if part.parent in known else None].append(part)
    ordered = below[None]
    for part in ordered:
        ordered.extend(below[part.path])
    return ordered


def template_parts(parts: list[Part]) -> set[int]:
    """Paths of the template's elements that occur once on a page; ``parts`` have the outermost first.

    Elements with the same vector are one part of the template if they hang below one
    place; if not, they only happen to occur together, and each place has its own.
    """
    by_path, places = {p.path: p for p in parts}, {}
    classes: dict[tuple[int, int], list[Part]] = defaultdict(list)
    for part in parts:
        around = by_path.get(part.parent)
        places[part.path] = places[part.parent] if around and around.vector == part.vector else part.parent
        classes[part.vector, places[part.path]].append(part)
    # The outermost element of a part hangs below an element of the part around it, or is the page.
    nested = [members for (_, place), members in classes.items() if place == -1 or place in by_path]
    return {p.path for members in nested for p in members if p.count == p.pages}


def deduce(parts: list[Part]) -> tuple[list[int], list[int]]:
    """Paths of the elements that may hold the article, the likeliest first, and of those with the template's own text."""
    parts = outermost_first(parts)
    template, by_path = template_parts(parts), {p.path: p for p in parts}
    below, kinds_around = defaultdict(list), {}
    for part in parts:
        below[part.parent].append(part)
        around = by_path.get(part.parent)
        kinds_around[part.path] = kinds_around[part.parent] | {around.kind} if around else frozenset()

    filled = lambda p: (-p.letters, p.path)
    roots = []
    for kind in (ARTICLE, MAIN):
        roots += [p.path for p in sorted((p for p in parts if p.kind == kind and kind not in kinds_around[p.path]), key=filled)]
    # Without such names, go inwards as long as one element of the template has most of the text.
    inwards, at = [], by_path.get(0)
    while at:
        inwards.append(at.path)
        inner = min((p for p in below[at.path] if p.path in template and p.kind != FRAME), key=filled, default=None)
        titled = any(p.kind == TITLE for p in below[at.path])
        at = inner if inner and inner.letters and inner.letters >= MOST * at.letters and not titled else None
    roots += reversed(inwards)
    own = lambda p: p.low == p.high and p.pages >= SAME_TEXT_PAGES and p.path in template
    fixed = [p.path for p in parts if own(p) and p.parent in by_path and by_path[p.parent].low != by_path[p.parent].high]
    return roots, fixed


def main_text(page: Page, roots: list[int], fixed: list[int]) -> str:
    """The blocks of text in the first of the ``roots`` that the page has."""
    paths = {e.path for e in page.elements if e.kind != FRAME}
    root = next((r for r in roots if r in paths and r), None)
    if root is None:
        root = next(r for r in deduce(list(page_parts(page, 1)))[0] if r in paths)
    kept, fixed = [], set(fixed)
    for path, above, kind in page.elements:
        inside = path == root or above >= 0 and kept[above]
        # The header of an article has its title, that of a page doesn't.
        heads_page = kind == HEADER and page.elements[above].kind not in (ARTICLE, MAIN)
        kept.append(inside and kind != FRAME and path not in fixed and not heads_page)
    return "\n".join(text for element, _, text in page.blocks if kept[element])


def _count_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = Reader()
    for batch in batches:
        found: dict[tuple[str, int], Part] = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            page = page.as_py() or ""
            key = int.from_bytes(blake2b(page.encode("utf-8", "replace"), digest_size=8).digest(), "little") % _PRIME
            for new in page_parts(reader.read(page), key):
                old = found.get((host, new.path))
                found[host, new.path] = new if old is None else Part(
                    *new[:3], (old.vector + new.vector) % _PRIME, *(a + b for a, b in zip(old[4:7], new[4:7])), min(old.low, new.low), max(old.high, new.high)
                )
        columns = [pa.array([host for host, _ in found], pa.string()), *map(pa.array, zip(*found.values()))] if found else []
        if columns:
            columns[3] = columns[3].cast(pa.int32())
            yield pa.RecordBatch.from_arrays(columns, names=["host", *Part._fields])


def _deduce_template(host: pa.Table) -> pa.Table:
    parts = [Part(*row) for row in zip(*(host.column(name).to_pylist() for name in Part._fields))]
    roots, fixed = deduce(parts)
    lists = [pa.array([x], pa.list_(pa.int64())) for x in (roots, fixed)]
    return pa.table([host.column("host").slice(0, 1), *lists], names=["host", "roots", "fixed"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = Reader()
    for batch in batches:
        rows = zip(batch.column("html"), batch.column("roots").to_pylist(), batch.column("fixed").to_pylist())
        texts = [main_text(reader.read(page.as_py() or ""), roots or [], fixed or []) for page, roots, fixed in rows]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row of ``pages`` (page_id, url, html).

    The text has one line for each block, such as a title or a paragraph, with single
    spaces. Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out. Pages that are null or have no text get an empty one; repeated rows stay.
    Pages whose url is null or names no host count as one host.
    """
    spark, folder = pages.sparkSession, run_dir(pages.sparkSession, "page_text")
    host = F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))

    def stored(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    vector = (F.sum(F.col("vector").cast("decimal(20, 0)")) % F.lit(_PRIME)).cast("long")
    sums = [F.sum(c).alias(c) for c in ("pages", "count", "letters")]
    found = rows.select("host", "html").mapInArrow(_count_elements, ELEMENTS).groupBy("host", "path", "parent", "kind")
    elements = stored(found.agg(vector.alias("vector"), *sums, F.min("low").alias("low"), F.max("high").alias("high")), "elements")
    hosts = elements.where("path = 0").select("host", F.col("pages").alias("of_host"))
    common = elements.join(hosts, "host").where(F.col("pages") * RARE >= F.col("of_host")).drop("of_host")
    templates = stored(common.groupBy("host").applyInArrow(_deduce_template, TEMPLATE), "templates")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return rows.join(templates, "host", "left").select("page_id", "url", "html", "roots", "fixed").mapInArrow(_extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_text(spark.read.parquet(table_path(folder, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

"""From raw documents to token ids of a training corpus, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as
Parquet and read again as the next one's ``docs``; ``folder`` has the side tables.
All stages but the last return the columns of documents, whatever else these are
called. Null texts are judged like empty ones; of repeated rows the second stage keeps
one. The stages are:

1. quality classifier: documents that are likelier poor than not go;
2. n-gram Jaccard join: one document of each near-duplicate group stays;
3. benchmark decontamination: documents that repeat ten words of a test item go;
4. secret scans: secrets are masked, character by character;
5. byte-level BPE: texts become token ids with byte offsets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.llm.bpe import VOCABULARY, encode
from liftboard.llm.decontamination import scan_for_items
from liftboard.llm.near_duplicates import drop_near_duplicates
from liftboard.llm.other_columns import with_texts_only
from liftboard.llm.quality import with_quality
from liftboard.llm.secrets import mask_secrets
from liftboard.session import run_dir, table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose grade is above the lowest with a probability of at least one half."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return with_texts_only(docs, lambda rows: with_quality(rows, labels).where("tail_probability >= 0.5"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by sharing 80 % of their five-word shingles."""
    return drop_near_duplicates(docs, 5, 80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item, or all words of a shorter one."""
    found = scan_for_items(docs, spark.read.parquet(table_path(folder, "benchmark"))).where("n_hit > 0")
    # Equal texts are contaminated alike, so the text's hash alone says which rows go.
    hits = found.select(F.col("text_key").alias("hit")).distinct()
    return with_texts_only(docs, lambda rows: rows.join(hits, F.xxhash64("text") == F.col("hit"), "left_anti"))


def mask(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked."""
    return mask_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token ids and their byte offsets; the vocabulary's folder is $TOKENIZER_DIR."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``folder``'s documents; each stage's result is kept in the shared folder."""
    docs, out = spark.read.parquet(table_path(folder, "documents")), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(out, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

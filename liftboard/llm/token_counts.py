"""Number of unigram-model tokens in texts, from one walk through a trie of their words.

A word's best segmentation has the highest sum of token scores. The best score
of a prefix is the same for every word that begins with it, so the distinct new
words of a batch are visited in sorted order, as a walk through their trie: what
was computed for the common prefix of two neighbours is kept, and each node is
scored once. The count at a word's last node is stored, and a text's count is the
sum over its words. Nothing is shuffled.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from liftboard.session import table_path

VOCABULARY = "piece_bpe_32k.model"
WORD_BEGIN = "▁"
CACHED_WORDS = 1 << 20
# Score of a character that no token covers; it counts as its UTF-8 bytes.
UNKNOWN = -20.0


def read_scores(path: str) -> dict[str, float]:
    """Log-probabilities of the tokens in a sentencepiece file.

    The file lists tokens from frequent to rare without probabilities; those are
    taken to fall as one over the place in the list (Zipf's law).
    """
    model = SentencePieceProcessor(model_file=path)
    tokens = [
        model.id_to_piece(k)
        for k in range(model.vocab_size())
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))
    ]
    total = math.log(sum(1 / k for k in range(1, len(tokens) + 1)))
    return {token: -math.log(k) - total for k, token in enumerate(tokens, 1)}


class WordCounts(dict):
    """Token counts of words. ``learn`` adds words; words are UTF-8 bytes without white space."""

    def __init__(self, scores: dict[str, float]):
        self.tokens: dict = {}
        for token, score in scores.items():
            node = self.tokens
            for character in token:
                node = node.setdefault(character, {})
            node[""] = score

    def learn(self, words: set[bytes]) -> None:
        """Count the tokens of those ``words`` that are not known yet, scoring each common prefix once.

        A full cache is emptied before. Afterwards all ``words`` are known, whatever their number.
        """
        new = [w for w in words if w not in self]
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = words
        path, last = [(0.0, 0, [(0.0, 0, self.tokens)])], ""
        for word in sorted(WORD_BEGIN + w.decode(errors="replace") for w in new):
            del path[len(commonprefix((last, word))) + 1 :]
            for character in word[len(path) - 1 :]:
                path.append(self._step(path[-1], character))
            self[word[1:].encode()] = path[-1][1]
            last = word

    def _step(self, node: tuple, character: str) -> tuple:
        """Best score and count one character on, and the tokens that may still end later."""
        best, count, open_tokens = -math.inf, 0, []
        for score, n, token in node[2]:
            if (token := token.get(character)) is not None:
                open_tokens.append((score, n, token))
                if "" in token and score + token[""] > best:
                    best, count = score + token[""], n + 1
        if "" not in self.tokens.get(character, ()) and node[0] + UNKNOWN > best:
            best, count = node[0] + UNKNOWN, node[1] + len(character.encode())
        open_tokens.append((best, count, self.tokens))
        return best, count, open_tokens


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, number of words and number of tokens of each text.

    Words are parted by ASCII white space. There is one row per input row; a
    null or empty text has no words and no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_scores(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(shared.value)
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                texts = [t.split() for t in pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()]
                counts.learn(set().union(*texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([len(t) for t in texts], pa.int64()),
                        pa.array([sum(map(counts.__getitem__, t)) for t in texts], pa.int64()),
                    ],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document.

    ``tokenizers`` is the folder of vocabulary files, by default $TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(spark.read.parquet(table_path(folder, "documents")), vocabulary)

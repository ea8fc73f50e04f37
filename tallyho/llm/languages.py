"""Language identification with high-dimensional letter vectors.

Each letter has a fixed random vector of plus and minus ones. Three letters in
a row become one vector by permuting each by its place and multiplying them; a
text is the sum over all its runs of three. Documents are compared with the
sums of each language by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read_table
from tallyho.llm.shingles import mix

DIMENSIONS = 1024
SYMBOLS = 64
BATCH_CHARS = 1 << 20
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """Per code point its letter's number: 0 for other characters, 1-26 for a-z, a hashed one for other letters."""
    table = np.zeros(0x110000, np.uint8)
    points = [k for k in range(0x110000) if chr(k).isalpha()]
    lower = np.array([ord(chr(k).lower()[0]) for k in points], np.uint64)
    hashed = 27 + mix(lower) % np.uint64(SYMBOLS - 27)
    table[points] = np.where((lower >= 97) & (lower <= 122), lower - np.uint64(96), hashed)
    return table


class Letters:
    """Counts and vectors of letter runs, made once per Python worker."""

    _made: Letters | None = None

    def __init__(self) -> None:
        self.table = _symbols()
        letters = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
        self.placed = [np.roll(letters, place, axis=1) for place in (2, 1, 0)]

    @classmethod
    def get(cls) -> Letters:
        cls._made = cls._made or cls()
        return cls._made

    def runs(self, text: str) -> np.ndarray:
        """Numbers of all runs of three in the text, any stretch of other characters read as one space."""
        letters = self.table[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        letters = np.concatenate(([np.uint8(0)], letters, [np.uint8(0)]))
        letters = letters[(letters > 0) | np.concatenate(([True], letters[:-1] > 0))].astype(np.int32)
        return letters[:-2] * SYMBOLS**2 + letters[1:-1] * SYMBOLS + letters[2:] if len(letters) > 2 else letters[:0]

    def vectors(self, runs: np.ndarray) -> np.ndarray:
        a, b, c = runs // SYMBOLS**2, runs // SYMBOLS % SYMBOLS, runs % SYMBOLS
        return (self.placed[0][a] * self.placed[1][b] * self.placed[2][c]).astype(np.float32)

    def bundles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text the sum of its runs' vectors, and how many runs it has."""
        out, sizes, group, chars = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts), np.int64), [], 0
        for k, text in enumerate(texts):
            group.append(self.runs(text))
            sizes[k], chars = len(group[-1]), chars + len(text)
            if chars >= BATCH_CHARS // 4 or k + 1 == len(texts) or len(group) == 64:
                used, place = np.unique(np.concatenate(group), return_inverse=True)
                row = np.repeat(np.arange(len(group)), [len(g) for g in group])
                counts = np.bincount(row * len(used) + place, minlength=len(group) * len(used)).reshape(len(group), -1)
                if len(used):
                    out[k + 1 - len(group) : k + 1] = counts.astype(np.float32) @ self.vectors(used)
                group, chars = [], 0
        return out, sizes


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column("text").to_pylist()]


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        bundles, _ = Letters.get().bundles(_texts(batch))
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            sums[lang] = sums.get(lang, 0) + bundles[langs == lang].sum(axis=0, dtype=np.float64)
    for lang, total in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * DIMENSIONS), "k": pa.array(np.arange(DIMENSIONS)), "v": pa.array(total)})


def learn(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One vector of length 1 per value of ``lang`` over all rows with a text and a language.

    Each task adds up its rows first; what reaches the driver is one vector per
    language, whatever the number of documents.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    parts = rows.mapInArrow(_add_up, "lang string, k bigint, v double")
    sums = parts.groupBy("lang", "k").agg(F.sum("v").alias("v"))
    vectors = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("k", "v"))).alias("kv")).select("lang", "kv.v")
    found = {r.lang: np.array(r.v) for r in vectors.collect()}
    return {lang: v / n for lang, v in sorted(found.items()) if (n := np.linalg.norm(v)) > 0}


def predict(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) per row: the nearest language and its cosine, at least 0.

    Texts without a letter, null ones, and all texts if nothing was learned,
    get ``und`` and 0. Equal scores go to the first language by name.
    """
    names = [*prototypes, UNKNOWN]
    matrix = np.array(list(prototypes.values()) or np.zeros((0, DIMENSIONS)), np.float32).T

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bundles, sizes = Letters.get().bundles(_texts(batch))
            length = np.maximum(np.linalg.norm(bundles, axis=1), 1e-9)
            cosines = (bundles @ matrix) / length[:, None]
            known = (sizes > 0) & bool(prototypes)
            best = np.where(known, cosines.argmax(axis=1) if prototypes else 0, len(names) - 1)
            score = np.where(known, cosines.max(axis=1, initial=0), 0).clip(0, 1).astype(np.float64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array([names[k] for k in best]), "score": pa.array(score)})

    return documents.select("doc_id", "text").mapInArrow(nearest, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by a checksum of their ids, that nothing is learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    prototypes = learn(documents.where(~held_out()))
    return predict(documents, prototypes).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

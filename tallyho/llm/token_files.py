"""Token-id files: documents as one long row of ids, cut where Elias-Fano numbers say.

A file holds blocks. Each has the ids of whole documents in ascending order of
their numbers, two bytes per id where the vocabulary allows, the documents'
boundaries and numbers in Elias-Fano form, and where it begins in its part.
Blocks are rows of Parquet files, so lost or repeated tasks leave no trace.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.common import read_table
from tallyho.llm.elias_fano import EliasFano, encode
from tallyho.session import fresh_folder

END = 0
BLOCK_IDS = 1 << 20
BATCH = 1024
CACHED = 1_000_000
BLOCKS = "part int, block int, start bigint, n_ids bigint, width int, doc_ids binary, bounds binary, ids binary"
# Longer words are not kept, as they hardly come again.
LONGEST = 64
# So many new words are encoded as one text.
TOGETHER = 500


class Encoder:
    """Encodes texts word by word and keeps the ids of words it has met.

    A byte-level tokenizer begins anew where a run of letters or digits ends,
    and at a space or line break right before a visible character. Texts are
    cut there, but only where plain ASCII characters show it.
    """

    _made: dict[str, Encoder] = {}

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}
        # Added tokens such as <|endoftext|> are found before all else and must stay whole.
        added = [list(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.run = np.zeros(256, np.uint8)
        self.run[list(string.ascii_letters.encode())], self.run[list(string.digits.encode())] = 1, 2
        self.ends_run = np.arange(256) < 128
        self.ends_run[[y for token in added for x, y in pairwise(token) if self.run[x] != self.run[y]]] = False
        # These bytes begin white space beyond ASCII, among other characters.
        self.visible = np.arange(256) > 32
        self.visible[[0xC2, 0xE1, 0xE2, 0xE3] + [token[0] for token in added]] = False
        # Such a vocabulary writes one character for each byte.
        vocabulary = self.tokenizer.get_vocab()
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size[list(vocabulary.values())] = [len(token) for token in vocabulary]

    @classmethod
    def get(cls, path: str) -> Encoder:
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words begin in the joined texts, and the end."""
        run = self.run[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (run[:-1] > 0) & (run[:-1] != run[1:]) & self.ends_run[data[1:]]
        before_visible = np.append(self.visible[data[1:]], False)
        before_visible[bounds[1:] - 1] = False
        cut[:-1] |= ((data == ord(" ")) | (data == ord("\n"))) & before_visible
        cut[bounds] = True
        return np.flatnonzero(cut)

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, many at once where a space keeps them apart."""
        apart = [len(w) > 1 and w[0] == ord(" ") and self.visible[w[1]] for w in words]
        spaced = list(compress(words, apart))
        groups = [spaced[at : at + TOGETHER] for at in range(0, len(spaced), TOGETHER)]
        groups += [[w] for w, a in zip(words, apart, strict=True) if not a]
        texts = [b"".join(g).decode() for g in groups]
        for group, e in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(e.ids, self.kind)
            ends = np.searchsorted(np.cumsum(self.size[ids]), np.cumsum([len(w) for w in group])) + 1
            found, ends = ids.tobytes(), (ends * self.kind.itemsize).tolist()
            self.known.update((w, found[x:y]) for w, x, y in zip(group, [0, *ends], ends, strict=False))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as bytes, the same as from encoding it whole."""
        if len(self.known) > CACHED:
            # Words that come again are taken over, and the others forgotten at the next turn.
            self.known, self.before = {}, self.known
        each = [t.encode() for t in texts]
        joined = b"".join(each)
        if not joined:
            return each
        bounds = np.cumsum([0] + [len(t) for t in each])
        cuts = self._cuts(np.frombuffer(joined, np.uint8), bounds)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(joined)]).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in different if w not in self.known]
        self.known.update((w, self.before[w]) for w in new if w in self.before)
        new = [w for w in new if w not in self.known]
        self._learn(new)
        ids = pa.array([self.known[w] for w in different], pa.large_binary()).take(words.indices)
        for w in new:
            if len(w) > LONGEST:
                del self.known[w]
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(cuts, bounds)]
        found = ids.buffers()[2].to_pybytes()
        return [found[x:y] for x, y in pairwise(ends.tolist())]


def _block(part: int, block: int, start: int, ids: list[bytes], docs: list[int], kind: np.dtype) -> pa.RecordBatch:
    bounds = np.cumsum([0] + [len(i) // kind.itemsize for i in ids])
    row = [part, block, start, int(bounds[-1]), kind.itemsize, encode(np.array(docs)), encode(bounds), b"".join(ids)]
    names = ["part", "block", "start", "n_ids", "width", "doc_ids", "bounds", "ids"]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode every text and write all ids to ``folder`` in ascending order of doc_id.

    ``tokenizer`` is a tokenizers file that every worker can read. Null texts
    count as empty; each document ends with id 0. Rows of one id follow each
    other by text. A document longer than a block gets a block of its own.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder.get(tokenizer), TaskContext.get().partitionId()
        end = np.array([END], encoder.kind).tobytes()
        block = start = held = 0
        ids: list[bytes] = []
        docs: list[int] = []
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                texts = [t or "" for t in some.column("text").to_pylist()]
                for doc, found in zip(some.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                    size = len(found) // encoder.kind.itemsize + 1
                    if held and held + size > BLOCK_IDS:
                        yield _block(part, block, start, ids, docs, encoder.kind)
                        block, start, held, ids, docs = block + 1, start + held, 0, [], []
                    ids.append(found + end)
                    docs.append(doc)
                    held += size
        if docs:
            yield _block(part, block, start, ids, docs, encoder.kind)

    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document; ``start`` counts the ids of all documents before it.

    ``ids`` are little-endian unsigned 32-bit numbers. Parts follow each other;
    only their sizes, one row each, are ordered as a whole.
    """
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].as_py() for c in ("part", "start", "width", "doc_ids", "bounds", "ids")}
                bounds = EliasFano(one["bounds"]).values()
                ids = np.frombuffer(one["ids"], f"<u{one['width']}")
                docs = EliasFano(one["doc_ids"]).values()
                for at in range(0, len(docs), BATCH):
                    b = bounds[at : at + BATCH + 1]
                    each = [ids[x:y].astype("<u4").tobytes() for x, y in zip(b[:-1], b[1:], strict=True)]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "part": pa.array([one["part"]] * len(each), pa.int32()),
                            "doc_id": pa.array(docs[at : at + BATCH]),
                            "start": pa.array(one["start"] + b[:-1]),
                            "n_tokens": pa.array(np.diff(b)),
                            "ids": pa.array(each, pa.binary()),
                        }
                    )

    documents = blocks.mapInArrow(cut, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return documents.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")


def encode_documents(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Write all documents as token files to the shared folder and return where each lies, from the files.

    The byte-level vocabulary is taken from ``tokenizer_folder``, by default
    the folder that TOKENIZER_DIR names.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "token-files")
    source = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    write_token_files(documents, os.path.join(source, "byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return encode_documents(read_table(spark, folder, "documents"))

"""Token ids of documents as Parquet files made for selective reads.

Documents are dealt out by ranges of their id, sorted, encoded and written as
one row each: the id, the number of tokens and the list of token ids.  Ids are
stored bit-packed by delta or dictionary encoding in row groups of a set size
with page indexes, so a reader can fetch the lengths alone, or the tokens of a
few documents, without reading the rest.

Defined results: a null or empty text yields the end id only; rows with equal
or null ids are all kept, null ids first; extra columns are not read.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.position import running_total
from emberline.sources.tables import Scratch, input_table, scratch_path

#: Words that a worker process remembers with their ids.
MEMORY_WORDS = 500_000
#: Documents encoded together.
GROUP = 256
END_ID = 2


#: The byte-level alphabet: printable bytes stand for themselves, the others for code points from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


#: ASCII punctuation that belongs to no contraction; the tokenizer keeps a run of it together.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

#: What makes the ids of a word depend on more than its lower-case letters: the start of a special token, which is
#: known by its exact case; combining marks (U+0300 to U+036F), which join some letters in one case only; and U+0130,
#: which becomes a letter and a mark.
CASED = (b"<|", b"\xCC", b"\xCD", "\u0130".encode())


def is_cased(text: bytes) -> bool:
    return any(part in text for part in CASED)


def folded_words(text: bytes) -> list[bytes]:
    """The words of a text with ASCII letters in lower case, save for words that need their own case."""
    if not is_cased(text):
        return text.lower().split()
    return [w if is_cased(w) else w.lower() for w in text.split()]


class _Marks(dict):
    """Ids of runs of punctuation; short runs are remembered."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, run: bytes) -> list[int]:
        ids = [t.id for t in self.tokenizer.model.tokenize(run.decode())]
        if len(run) <= 3:
            self[run] = ids
        return ids


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that folds case, drops white space and splits at punctuation.

    Such a tokenizer gives a word the same ids wherever it stands, so each
    different word is encoded once and remembered, up to ``MEMORY_WORDS``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.marks = _Marks(self.tokenizer)
        #: Numbers words in the order of their first appearance.
        self.number = defaultdict(count().__next__)
        self.ids, self.start = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, word: bytes) -> list[int]:
        """Ids of one word; letters with marks behind them go straight to the vocabulary."""
        if is_cased(word):
            return self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        stem = word.rstrip(MARKS)
        letters = stem.decode("utf-8", "replace")
        if not stem.isalpha() and stem:  # true of ASCII letters only
            if not letters.isalpha() or "Σ" in letters or not is_normalized("NFC", letters):
                return self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            letters = letters.lower().encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = [t.id for t in self.tokenizer.model.tokenize(letters)] if stem else []
        return ids + self.marks[word[len(stem):]] if len(stem) < len(word) else ids

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        split = [folded_words(t) for t in texts]
        number, known = self.number, len(self.number)
        at = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
        new = list(islice(reversed(number), len(number) - known))[::-1]
        found = [self._encode(w) for w in new]
        ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
        start = np.concatenate([self.start, self.start[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])
        if len(number) <= MEMORY_WORDS:
            self.ids, self.start = ids, start
        else:
            for word in new:
                del number[word]
            number.default_factory = count(known).__next__
        first, size = start[at], start[at + 1] - start[at]
        ends = np.cumsum(size)
        out = ids[np.arange(int(size.sum())) + np.repeat(first - (ends - size), size)]
        return out, np.diff(np.concatenate([[0], ends])[np.cumsum([0, *map(len, split)])])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, which later tasks go on using."""
    return WordEncoder(path)


def encoded(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens`` (with the end id) of each document, in place."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = word_encoder(tokenizer)
        for batch in batches:
            for i in range(0, len(batch), GROUP):
                part = batch.slice(i, GROUP)
                ids, size = encode_texts([t or b"" for t in part["text"].to_pylist()])
                ids = np.insert(ids, np.cumsum(size), end_id)
                offsets = np.concatenate([[0], np.cumsum(size + 1)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array((size + 1).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))],
                    names=["doc_id", "n_tokens", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(encode, "doc_id long, n_tokens int, tokens array<int>")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                 encoding: str = "delta", row_group_mb: int = 16, page_kb: int = 256) -> None:
    """Write the token ids of ``docs`` under ``path`` in ascending ``doc_id`` order.

    ``encoding`` is ``delta`` or ``dictionary``; the former suits large
    vocabularies, the latter texts with few different ids.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    encoded(ordered, tokenizer, end_id).write \
        .option("parquet.writer.version", "PARQUET_2_0") \
        .option("parquet.enable.dictionary", str(encoding == "dictionary").lower()) \
        .option("parquet.block.size", row_group_mb << 20) \
        .option("parquet.page.size", page_kb << 10) \
        .option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``write_tokens`` wrote; select only the columns needed."""
    return spark.read.schema("doc_id long, n_tokens int, tokens array<int>").parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document, read from its files.

    ``start`` counts the ids of all documents before it, and the checksum is
    the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            ids, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "n_tokens", "ids_crc32"])

    scratch = Scratch(spark, "token-index")
    # Stored, as dealing rows out by ranges reads them twice.
    rows = scratch.store(read_tokens(spark, path).select("doc_id", "tokens")
                         .mapInArrow(digest, "doc_id long, n_tokens long, ids_crc32 long"))
    return running_total(rows, scratch, "n_tokens", ["doc_id", "ids_crc32"], name="start") \
        .select("doc_id", "start", "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and return their index."""
    spark = docs.sparkSession
    path = scratch_path(spark, "tokens")
    write_tokens(docs, path, tokenizer or default_tokenizer())
    return token_index(spark, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from the files."""
    return tokenized(input_table(spark, tables_dir, "documents"))

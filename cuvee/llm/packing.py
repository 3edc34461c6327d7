"""Packing tokenized documents into fixed-length training sequences by bounded-space best fit.

Every task packs the documents it reads, so nothing is shuffled. A sequence's place is known as soon as a
piece is placed, so rows leave the task at once and only the free space of the open sequences is kept.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from cuvee.llm.texts import small_batches
from cuvee.session import ship_package
from cuvee.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Sequences a task keeps open; beyond that the fullest is closed.
OPEN_SEQUENCES = 4096
END_OF_DOCUMENT = 0
#: Bits of a sequence's number below a saved row's place in its file, and below the file's place among all. No text
#: has more than 2**31 tokens, so a row opens fewer than 2**20 sequences of the usual length. That leaves room for
#: 2**20 files of 2**23 rows; more are an error.
ROW_BITS, FILE_BITS = 20, 43

#: The vocabulary's rank file, and the file of the tokenizer that encodes what the fast one refuses.
VOCABULARY, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: How the vocabulary's tokenizer splits text before merging, and its one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


class OpenSequences:
    """Open sequences by free space: bit f of ``bits`` is set if a sequence with f free tokens is open."""

    def __init__(self, capacity: int, most: int) -> None:
        self.capacity, self.most, self.n_open, self.opened = capacity, most, 0, 0
        self.bits = 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.n_open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece where it leaves the least space; returns the sequence's number and the offset in it."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.opened
            self.opened += 1
        left = free - length
        if left:
            if self.n_open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)  # the fullest closes for good
            self.by_free[left].append(number)
            self.bits |= 1 << left
            self.n_open += 1
        return number, self.capacity - free


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full, but the first one, which takes the remainder."""
    first = n_tokens % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n_tokens, capacity))]


def load_encoding(path: str):
    """The byte-level BPE of a rank file."""
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


class TextEncoder:
    """Token ids of texts. The fast encoder gives up on very long runs of white space; these go to a slower one."""

    def __init__(self, vocabulary: str, tokenizer: str) -> None:
        self.fast, self.tokenizer = load_encoding(vocabulary), tokenizer

    @cached_property
    def slow(self):
        from tokenizers import Tokenizer
        return Tokenizer.from_file(self.tokenizer)

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.slow.encode(text, add_special_tokens=False).ids


def _plain_path(path: str) -> str:
    """Spark writes the same local path with one slash or with three."""
    return path.replace(":///", ":/", 1)


def file_order(files: list[str]) -> dict[str, int]:
    """Each file's place when names are sorted with their numbers as numbers, as Spark counts part files."""
    return {name: i for i, name in enumerate(sorted(map(_plain_path, files), key=lambda name: [
        int(x) if i % 2 else x for i, x in enumerate(re.split(r"([0-9]+)", name))]))}


def consecutive(batches: Iterator[pa.RecordBatch], order: dict[str, int]) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Batches cut where the next row is not the one after it in the same file.

    Columns 2 and 3 hold the file and the row's place in it. Each piece comes with the number of its first sequence
    if a new run of rows begins, else None.
    """
    after = None
    for batch in batches:
        files = np.array([order[_plain_path(name)] for name in batch.column(2).to_pylist()], np.int64)
        rows = batch.column(3).to_numpy()
        if len(rows) and (int(files.max()) >> 63 - FILE_BITS or int(rows.max()) >> FILE_BITS - ROW_BITS):
            raise ValueError("too many files, or rows in a file, to number their sequences in order")
        places = (files << FILE_BITS) + (rows << ROW_BITS)
        cuts = [0, *(np.flatnonzero(np.diff(places) != 1 << ROW_BITS) + 1).tolist(), len(places)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                first = int(places[start])
                yield None if first == after else first, batch.slice(start, end - start)
                after = int(places[end - 1]) + (1 << ROW_BITS)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   saved_order: bool = False, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``tokens``, ``sequence_id``, ``offset``.

    ``tokens`` holds the piece's ids as little-endian unsigned 32-bit numbers; id 0 ends every document.
    Only documents longer than ``capacity`` are cut. Longer pieces of a batch are placed first, since
    short ones fill the gaps. Needs ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text is the end mark alone; repeated rows are packed each; an empty table gives no rows.

    ``vocabulary`` is a rank file and ``tokenizer`` the same vocabulary's tokenizer file, by default those of the folder
    TOKENIZER_DIR; Spark sends them to the executors. Numbers of sequences hold the partition in their upper bits.

    With ``saved_order``, for documents just read from Parquet files, sequences are numbered in the order in which the
    documents were saved: Spark reads large files first, so its partitions do not tell that order. The upper bits
    then hold the file's and the row's place, and documents of different files never share a sequence.
    """
    spark = docs.sparkSession
    ship_package(spark)
    small_batches(docs)
    paths = [vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY),
             tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)]
    for path in paths:
        spark.sparkContext.addFile(path)
    names = [os.path.basename(path) for path in paths]
    schema = StructType([
        docs.schema["doc_id"], StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("tokens", BinaryType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType())])

    order = file_order(docs.inputFiles()) if saved_order else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(*map(SparkFiles.get, names))
        open_sequences = OpenSequences(capacity, OPEN_SEQUENCES)
        first_number = TaskContext.get().partitionId() << 40
        for first, batch in consecutive(batches, order) if saved_order else ((None, batch) for batch in batches):
            if first is not None:
                open_sequences, first_number = OpenSequences(capacity, OPEN_SEQUENCES), first
            rows, tokens, pieces = [], [], []
            for i, value in enumerate(batch.column(1)):
                text = (value.as_py() or b"").decode("utf-8", "replace")
                ids = np.array([*encoder.encode(text), END_OF_DOCUMENT], "<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    pieces.append((-length, len(rows)))
                    rows.append((i, piece, start, length))
                    tokens.append(ids[start:start + length].tobytes())
            places: list = [None] * len(rows)
            for length, at in sorted(pieces):
                number, offset = open_sequences.place(-length)
                places[at] = (first_number + number, offset)
            of, piece, start, length = np.array(rows, np.int64).reshape(-1, 4).T
            number, offset = np.array(places, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(tokens, pa.binary()), pa.array(number), pa.array(offset)],
                names=schema.names)

    place = ["_metadata.file_path", "_metadata.row_index"] if saved_order else []
    return docs.select("doc_id", F.col("text").cast("binary"), *place).mapInArrow(run, schema)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens go in training sequences, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")

"""Token-ID files for training: flat unsigned integers with 64-bit document offsets.

Documents are range-partitioned by id and each partition becomes two files:

    part-00012.ids    the ids of its documents, end token included, one after
                      another as little-endian unsigned integers
    part-00012.idx    for each document its id and where its ids end within
                      the .ids file, as little-endian 64-bit integers

The files sorted by name hold the documents in ascending order of their ids.
A partition's base, the number of ids in all files before it, is the prefix
sum of the partitions' counts and stands in ``bases.parquet``. Readers map the
files into memory and touch only the pages they use.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tokenizers
from pyarrow import fs as arrow_fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.llm.texts import Memo

WIDTHS = {2: "<u2", 4: "<u4"}


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, one distinct word at a time.

    No token of such a tokenizer spans white space, so a text's ids are those
    of its words; each distinct word is encoded once and remembered.
    """

    # In lower-case ASCII text these are the tokenizer's pre-tokens.
    _ascii_parts = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+").findall
    _printable = re.compile(rb"[!-~]+").fullmatch
    # The vocabulary writes printable bytes as themselves and the others, in order, from character 256 on.
    _shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    _alphabet = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_shown)))}

    def __init__(self, path: str, width: int):
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = WIDTHS[width]
        self.parts = Memo(self._encode_part)
        self.words = Memo(self._encode_word)

    def encode(self, text: str) -> bytes:
        """All ids of a whole text, without special tokens, as little-endian integers."""
        data = text.encode()
        return b"".join(map(self.words.__getitem__, (data.lower() if text.isascii() else data).split()))

    def _encode_word(self, word: bytes) -> bytes:
        if self._printable(word):
            return b"".join(map(self.parts.__getitem__, self._ascii_parts(word.lower())))
        text = word.decode()
        letters = text.rstrip(",.;:!?#$%&*|")
        lower = letters.lower()
        if letters.isalpha() and lower.isalpha() and "\u03a3" not in letters and is_normalized("NFC", letters):
            # Letters alone are one pre-token (sigma, whose lower case depends on its place, is left to the library).
            tail = self._ascii_parts(text[len(letters):].encode())
            return b"".join(map(self.parts.__getitem__, [lower.encode(), *tail]))
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()

    def _encode_part(self, part: bytes) -> bytes:
        return np.array([t.id for t in self.tokenizer.model.tokenize(part.decode("latin-1").translate(self._alphabet))], self.dtype).tobytes()


@lru_cache(maxsize=2)
def _encoder(name: str, width: int) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(SparkFiles.get(name), width)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", width: int = 2) -> DataFrame:
    """Write the files into ``folder``, which all executors must share; returns their list.

    ``width`` is the bytes of an id: 2 for vocabularies of up to 65,536
    entries. ``docs`` needs a long id column. Null texts count as empty and get the end token alone; rows
    with a null id come first and are stored under the smallest long. A task
    that is run again replaces its files by the same content, each in one step.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    tokenizer = tokenizer_path.rsplit("/", 1)[-1]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder, end = _encoder(tokenizer, width), np.array([end_id], WIDTHS[width]).tobytes()
        store, root = arrow_fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        part = TaskContext.get().partitionId()
        path, attempt = f"{root}/part-{part:05d}", f".{uuid.uuid4().hex}"
        ids, ends, total = [], [], 0
        with store.open_output_stream(path + ".ids" + attempt) as out:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    data = encoder.encode(text.as_py() or "") + end
                    out.write(data)
                    total += len(data) // width
                    ids.append(doc_id.as_py())
                    ends.append(total)
        with store.open_output_stream(path + ".idx" + attempt) as out:
            out.write(np.array([ids, ends], "<i8").T.tobytes())
        for kind in (".ids", ".idx"):
            store.move(path + kind + attempt, path + kind)
        yield pa.RecordBatch.from_pydict({"part": [part], "documents": [len(ids)], "ids": [total]})

    smallest = F.lit(-(1 << 63))
    parts = (docs.select(F.coalesce(F.col(id_col).cast("long"), smallest).alias("id"), F.col(text_col).alias("text"))
             .repartitionByRange("id").sortWithinPartitions("id")
             .mapInArrow(write, "part long, documents long, ids long"))
    # One row per file: few enough for one window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.write.parquet(f"{folder}/counts.parquet")
    (spark.read.parquet(f"{folder}/counts.parquet")
     .withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)))
     .withColumn("width", F.lit(width)).coalesce(1).write.parquet(f"{folder}/bases.parquet"))
    return spark.read.parquet(f"{folder}/bases.parquet")


class TokenFile:
    """The documents of one partition, mapped into memory."""

    def __init__(self, folder: str, part: int, width: int):
        store, root = arrow_fs.FileSystem.from_uri(folder)
        self.ids, index = (self._mapped(store, f"{root}/part-{part:05d}{kind}", dtype)
                           for kind, dtype in ((".ids", WIDTHS[width]), (".idx", "<i8")))
        self.doc_ids, self.ends = index.reshape(-1, 2).T

    @staticmethod
    def _mapped(store: arrow_fs.FileSystem, path: str, dtype: str) -> np.ndarray:
        """A view of the file; stores without local files are read instead."""
        if not isinstance(store, arrow_fs.LocalFileSystem):
            return np.frombuffer(store.open_input_file(path).read_buffer(), dtype)
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0:self.ends[i]]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: its id, where its ids start among those of all files, their
    number, and the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    bases = spark.read.parquet(f"{folder}/bases.parquet").select("part", "base", "width")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["part"], row["width"])
                sizes = np.diff(file.ends, prepend=0)
                crcs = [zlib.crc32(file[i].astype("<u4").tobytes()) for i in range(len(file))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids), pa.array(row["base"] + file.ends - sizes), pa.array(sizes),
                     pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (bases.repartitionByRange(max(1, bases.count()), "part")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))

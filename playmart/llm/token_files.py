"""Write token ids to binary record files with an index, and read them back.

A file is a row of records, one for each document: its length in bytes (8 bytes,
little-endian), a masked CRC-32 of these 8 bytes, the token ids as little-endian
unsigned integers (2 bytes each if the vocabulary allows, else 4), and a masked CRC-32
of the ids. Masking (rotate by 15 bits and add a constant) keeps a checksum of data
that itself holds checksums from cancelling out. The index is a Parquet table with the
file, offset and token count of each document, so readers can fetch records in any order.

Each task writes a file of its own under a name that no other attempt uses, and the
index names only the files of attempts that Spark accepted; a lost executor leaves at
most an unnamed file behind.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.pieces import shared_encoder
from playmart.llm.words import slices
from playmart.session import scratch_path
from playmart.sources.tables import read_table

_INDEX = "part int, file string, position bigint, doc_id bigint, offset bigint, n_tokens bigint, width int"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    return b"".join((head, struct.pack("<I", masked_crc(head)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(stream) -> bytes:
    """The next record of ``stream``; raises an error if a checksum doesn't fit."""
    head, check = stream.read(8), stream.read(4)
    if len(head) < 8 or struct.pack("<I", masked_crc(head)) != check:
        raise ValueError("damaged record length")
    payload, check = stream.read(struct.unpack("<Q", head)[0]), stream.read(4)
    if struct.pack("<I", masked_crc(payload)) != check:
        raise ValueError("damaged record")
    return payload


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a folder of any URI it knows (file, hdfs, s3, gs ...)."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into record files below ``folder``; returns the index.

    Documents lie in ascending ``doc_id`` order over the files (by ``part``) and within
    each; null ids come first, and rows with equal ids are ordered by a hash of their
    text. A null text is encoded as an empty one. ``end_id`` is appended to each
    document. ``tokenizer`` is the content of a file of the tokenizers library.
    ``folder`` must be shared by all executors and is not emptied before.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, path = _store(folder)
        encoder = shared_encoder(tokenizer)
        width = 2 if max(encoder.largest_id, end_id or 0) < 1 << 16 else 4
        name, at, position = f"part-{part:05d}-{uuid.uuid4().hex}.rec", 0, 0
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for rows in slices(batch):
                    ids, bounds = encoder.encode(rows.column("text"), end_id)
                    data = ids.astype(f"<u{width}").tobytes()
                    counts = np.diff(bounds)
                    ends = at + np.cumsum(counts * width + 16)
                    out.write(b"".join(frame(data[a * width:b * width]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)))
                    n = rows.num_rows
                    yield pa.record_batch({
                        "part": pa.array(np.full(n, part, np.int32)), "file": pa.array([name] * n),
                        "position": pa.array(np.arange(position, position + n)), "doc_id": rows.column("doc_id"),
                        "offset": pa.array(ends - counts * width - 16), "n_tokens": pa.array(counts),
                        "width": pa.array(np.full(n, width, np.int32))})
                    at, position = int(ends[-1]), position + n

    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.select("doc_id", "text").mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names: its columns and ``ids_crc32``, a CRC-32 of all ids of
    the document as little-endian unsigned 32-bit integers. Every checksum is verified."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, path), name, stream = _store(folder), None, None
        for batch in batches:
            crcs = []
            for file, offset, width in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "width")), strict=True):
                if file != name:
                    name, stream = file, store.open_input_file(f"{path}/{file}")
                if stream.tell() != offset:
                    stream.seek(offset)
                crcs.append(zlib.crc32(np.frombuffer(unframe(stream), f"<u{width}").astype("<u4").tobytes()))
            yield pa.record_batch(batch.columns + [pa.array(crcs, pa.int64())], [*batch.schema.names, "ids_crc32"])

    return index.mapInArrow(read, f"{_INDEX}, ids_crc32 bigint")


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all documents before, over all files."""
    parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = index.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", (F.sum("_n").over(parts) - F.col("_n")).alias("_before"))  # a row for each file
    inside = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (index.withColumn("_inside", F.sum("n_tokens").over(inside) - F.col("n_tokens"))
            .join(before, "part").withColumn("start", F.col("_before") + F.col("_inside")).drop("_before", "_inside"))


def encoded_documents(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` below the shared checkpoint folder and return per document, read from the
    files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    folder = scratch_path(docs.sparkSession, "tokens")
    index = write_token_files(docs, folder, tokenizer, end_id)
    return with_starts(read_token_files(index, folder)).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of all documents, read back from the record files written for them."""
    return encoded_documents(read_table(spark, folder, "documents"), word_tokenizer())


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()

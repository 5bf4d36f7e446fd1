"""Write a corpus as compressed token files and read it back.

A file holds the ids of a range of documents in ascending id order. The ids run
on through blocks of fixed size. Each block is transposed into byte planes (all
lowest bytes, then all second ones, ...), which puts like bytes side by side,
and every plane is compressed with zstandard. The footer lists the blocks with
their places and the documents with their lengths, so a reader can fetch any
document from the blocks that hold it.

Layout: blocks, footer, footer length (8 bytes, little-endian), ``MAGIC``. The
footer holds two Arrow streams, each after its length: documents (``id``,
``n_tokens``) and blocks (``at``, ``n_ids``, ``planes``: the compressed sizes).

Null texts count as empty; every document ends with the end id. A table without
rows gives no documents. Repeated ids are kept as separate documents side by side,
null ids come first. Only the id and text columns are read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm import pieces as P

BYTE_FILE = "byte_bpe_50k.json"
MAGIC = b"TOKPLANE"
BLOCK_IDS = 1 << 16
END_ID = 2


class LibraryEncoder:
    """Encodes with the ``tokenizers`` library, each distinct piece once."""

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = P.PieceIds(self.encode_pieces)

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode_batch_fast(pieces.cast(pa.large_string()).to_pylist(), add_special_tokens=False)
        ids = [e.ids for e in found]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
        return np.fromiter((i for x in ids for i in x), np.int32, offsets[-1]), offsets

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and each text's offsets in them."""
        marked = np.zeros(len(texts), bool)
        for token in self.special:
            marked |= np.asarray(pc.fill_null(pc.match_substring(texts, token), False))
        at = np.flatnonzero(marked)
        if not len(at):
            return self.words.of_texts(texts, P.spaced_starts)
        # Special tokens split a text before anything else does; the library handles such texts whole.
        whole = [self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids for i in at]
        ids, offsets = self.words.of_texts(pc.if_else(pa.array(marked), "", texts), P.spaced_starts)
        return P.insert(ids, offsets, at, whole)


@lru_cache(maxsize=2)
def library_encoder(file: str) -> LibraryEncoder:
    return LibraryEncoder(file)


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    body = sink.getvalue().to_pybytes()
    return len(body).to_bytes(8, "little") + body


class TokenFileWriter:
    """Writes one token file to an open binary stream."""

    def __init__(self, sink, block_ids: int = BLOCK_IDS):
        self.sink, self.block_ids = sink, block_ids
        self.compress = zstandard.ZstdCompressor(level=1).compress
        self.rest = np.zeros(0, "<u4")
        self.at, self.blocks, self.documents = 0, [], []

    def add(self, documents: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.documents.append(pa.table({"id": documents, "n_tokens": pa.array(lengths, pa.int64())}))
        ids = np.concatenate([self.rest, ids.astype("<u4")])
        whole = len(ids) // self.block_ids * self.block_ids
        for first in range(0, whole, self.block_ids):
            self._block(ids[first : first + self.block_ids])
        self.rest = ids[whole:].copy()

    def _block(self, ids: np.ndarray) -> None:
        planes = [self.compress(np.ascontiguousarray(plane)) for plane in ids.view(np.uint8).reshape(-1, 4).T]
        self.blocks.append({"at": self.at, "n_ids": len(ids), "planes": [len(p) for p in planes]})
        for plane in planes:
            self.sink.write(plane)
            self.at += len(plane)

    def finish(self) -> tuple[int, int]:
        """Write the footer; returns the numbers of documents and ids."""
        if len(self.rest):
            self._block(self.rest)
        documents = pa.concat_tables(self.documents)
        blocks = pa.Table.from_pylist(self.blocks, pa.schema([("at", pa.int64()), ("n_ids", pa.int64()), ("planes", pa.list_(pa.int64()))]))
        footer = _stream(documents) + _stream(blocks)
        self.sink.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
        return len(documents), sum(b["n_ids"] for b in self.blocks)


class TokenFile:
    """Random access to a token file through its footer."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        tail = source.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token file")
        length = int.from_bytes(tail[:8], "little")
        footer = source.read_at(length, size - 16 - length)
        cut = 8 + int.from_bytes(footer[:8], "little")
        self.documents = pa.ipc.open_stream(footer[8:cut]).read_all()
        blocks = pa.ipc.open_stream(footer[cut + 8 :]).read_all()
        self.blocks = blocks.to_pylist()
        self.first_ids = np.concatenate([[0], np.cumsum(np.asarray(blocks["n_ids"], np.int64))])
        self.offsets = np.concatenate([[0], np.cumsum(np.asarray(self.documents["n_tokens"], np.int64))])
        self._last: tuple[int, np.ndarray] | None = None

    def block(self, number: int) -> np.ndarray:
        if self._last is None or self._last[0] != number:
            b, at = self.blocks[number], 0
            body = self.source.read_at(sum(b["planes"]), b["at"])
            ids = np.empty((b["n_ids"], 4), np.uint8)
            for k, size in enumerate(b["planes"]):
                ids[:, k] = np.frombuffer(zstandard.ZstdDecompressor().decompress(body[at : at + size]), np.uint8)
                at += size
            self._last = number, ids.reshape(-1).view("<u4")
        return self._last[1]

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from position ``first`` up to ``last`` of the whole file."""
        parts = [np.zeros(0, "<u4")]
        for number in range(int(np.searchsorted(self.first_ids, first, "right")) - 1, len(self.blocks)):
            start = self.first_ids[number]
            if start >= last:
                break
            parts.append(self.block(number)[max(0, first - start) : last - start])
        return np.concatenate(parts)

    def document(self, number: int) -> np.ndarray:
        return self.ids(int(self.offsets[number]), int(self.offsets[number + 1]))


def write_token_files(documents: DataFrame, vocabulary: str, folder: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Write token files and their list below ``folder``, which all executors share; returns the list.

    Each task writes a file of its own name, and the list, which Spark commits,
    names only files of tasks that succeeded.
    """
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = library_encoder(vocabulary), None
        for batch in batches:
            done = 0
            for texts in P.slices(batch.column(1)):
                if writer is None:
                    store, top = fs.FileSystem.from_uri(folder)
                    store.create_dir(top, recursive=True)
                    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.tokens"
                    sink = store.open_output_stream(f"{top}/{name}")
                    writer = TokenFileWriter(sink)
                ids, offsets = encoder.encode(texts)
                writer.add(batch.column(0).slice(done, len(texts)), np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1)
                done += len(texts)
        if writer is not None:
            n_documents, n_tokens = writer.finish()
            sink.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "documents": n_documents, "tokens": n_tokens}])

    rows.mapInArrow(write, "part long, file string, documents long, tokens long").write.parquet(f"{folder}/files")
    return documents.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame, folder: str, id_type: str = "bigint", id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, ``start`` (ids of all documents before it), ``n_tokens`` and its ``tokens``.

    ``tokens`` holds little-endian unsigned 32-bit integers. The running total
    over the list of files needs one row per file.
    """
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("before")).repartition(max(1, files.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{top}/{row['file']}") as source:
                file = TokenFile(source)
                first, count = 0, len(file.documents)
                while first < count:
                    # As many documents as fill about one slice, read block by block.
                    last = int(np.searchsorted(file.offsets, file.offsets[first] + P.SLICE_BYTES // 4, "right")) - 1
                    last = min(count, max(first + 1, last))
                    bounds = file.offsets[first : last + 1]
                    body = file.ids(int(bounds[0]), int(bounds[-1]))
                    ends = pa.py_buffer(((bounds - bounds[0]) * 4).astype(np.int32))
                    tokens = pa.BinaryArray.from_buffers(pa.binary(), last - first, [None, ends, pa.py_buffer(body)])
                    part = file.documents.slice(first, last - first).combine_chunks()
                    yield pa.RecordBatch.from_arrays(
                        [part["id"].chunk(0), pa.array(bounds[:-1] + row["before"]), part["n_tokens"].chunk(0), tokens],
                        ["id", "start", "n_tokens", "tokens"])
                    first = last

    return placed.mapInArrow(read, f"id {id_type}, start long, n_tokens long, tokens binary").withColumnRenamed("id", id_column)

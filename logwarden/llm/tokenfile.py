"""Write documents as compressed token ids, and read them back.

Documents are ordered by id across all files. A row of a file is a segment: the ids
of its documents, how many tokens each has, and their tokens in blocks. Each block
has its length and checksum in front and is decoded on its own.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm import rangecoder
from logwarden.llm.rangecoder import BLOCK

SEGMENT_IDS = 1 << 22
KNOWN_PIECES = 1_000_000
HEADER = struct.Struct("<II")


class PieceTokenizer:
    """Token ids of texts, as little-endian 16-bit numbers, remembering those of each piece between spaces.

    The tokenizer must treat white space as a border only, so that a text's tokens are those of its pieces.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        special = self.tokenizer.get_added_tokens_decoder()
        self.mark, self.mark_text = next(((k, t.content) for k, t in special.items() if t.special), (None, ""))

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        pieces = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = set().union(*pieces) - self.known.keys()
        alone = {p for p in new if self.mark is None or self.mark_text in p}
        for piece in alone:
            self.known[piece] = self._ids([piece])[0].tobytes()
        rest = list(new - alone)
        # Many pieces go in one text, with a special token between them: that saves most of the time.
        for at in range(0, len(rest), 100_000):
            parts = [rest[k: k + 1000] for k in range(at, min(at + 100_000, len(rest)), 1000)]
            for part, ids in zip(parts, self._ids([self.mark_text.join(p) for p in parts])):
                ends = np.r_[np.flatnonzero(ids == self.mark), len(ids)].tolist()
                start = 0
                for piece, end_of_piece in zip(part, ends):
                    self.known[piece] = ids[start:end_of_piece].tobytes()
                    start = end_of_piece + 1
        last = struct.pack("<H", end)
        return [b"".join(map(self.known.__getitem__, p)) + last for p in pieces]


    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u2") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


#: Tokenizers of this Python worker, which keep what they have learned from task to task.
_tokenizers: dict[str, PieceTokenizer] = {}


def write_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of ``BLOCK`` ids, the last one filled up with zeros that its header doesn't count."""
    full = np.zeros((-(-len(ids) // BLOCK), BLOCK), np.uint16)
    full.reshape(-1)[: len(ids)] = ids
    counts = np.minimum(len(ids) - np.arange(len(full)) * BLOCK, BLOCK)
    return [HEADER.pack(n, zlib.crc32(row[:n].tobytes())) + coded
            for n, row, coded in zip(counts, full, rangecoder.encode(full))]


def read_blocks(blocks: list[bytes]) -> np.ndarray:
    """The ids of ``write_blocks``; a block that doesn't match its checksum is an error."""
    rows = rangecoder.decode([b[HEADER.size:] for b in blocks]).astype("<u2")
    out = []
    for k, (b, row) in enumerate(zip(blocks, rows)):
        n, crc = HEADER.unpack_from(b)
        if zlib.crc32(row[:n].tobytes()) != crc:
            raise ValueError(f"block {k} is damaged")
        out.append(row[:n])
    return np.concatenate(out) if out else np.empty(0, "<u2")


def write_tokens(docs: DataFrame, path: str, definition: str, end: int = 2) -> None:
    """Write ``doc_id, text`` in ascending order of the ids, null first; a null text has only the ``end`` token.

    ``definition`` is the JSON text of a tokenizer with at most 65,536 ids.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(sent.value) or _tokenizers.setdefault(sent.value, PieceTokenizer(sent.value))
        file, nth = TaskContext.get().partitionId(), 0
        keys, held, size = [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u2")
            columns = [[file], [nth], [keys], [[len(x) // 2 for x in held]], [write_blocks(ids)]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for b in batches:
            types = [pa.int32(), pa.int32(), pa.list_(b.schema.field("doc_id").type), pa.list_(pa.int64()), pa.list_(pa.binary())]
            for at in range(0, len(b), 500):
                part = b.slice(at, 500)
                for key, data in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text").to_pylist(), end)):
                    keys.append(key)
                    held.append(data)
                    size += len(data) // 2
                    if size >= SEGMENT_IDS:
                        yield segment()
                        keys, held, size, nth = [], [], 0, nth + 1
        if keys:
            yield segment()

    names = ["file", "nth", "doc_ids", "sizes", "blocks"]
    # Rows of one id are spread by their texts, so no id is too frequent for one task.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, f"file int, nth int, doc_ids array<{kind}>, sizes array<long>, blocks array<binary>") \
        .write.parquet(path)


def read_token_index(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in token files, decoded from their blocks.

    ``start`` counts the tokens of all documents before; the checksum is that of the ids as
    little-endian unsigned 32-bit numbers.
    """
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    names = ["file", "nth", "doc_id", "at", "n_tokens", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(len(b)):
                ids = read_blocks(b.column("blocks")[k].as_py()).astype("<u4")
                sizes = b.column("sizes")[k].values.to_numpy()
                at = np.r_[0, np.cumsum(sizes)]
                crcs = [zlib.crc32(ids[x:y].tobytes()) for x, y in zip(at, at[1:])]
                one = [pa.array(np.full(len(sizes), b.column(c)[k].as_py()), pa.int32()) for c in ("file", "nth")]
                yield pa.RecordBatch.from_arrays([*one, b.column("doc_ids")[k].values, pa.array(at[:-1]), pa.array(sizes),
                                                  pa.array(crcs, pa.int64())], names)

    docs = files.mapInArrow(run, f"file int, nth int, doc_id {kind}, at long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("file", "nth").rowsBetween(Window.unboundedPreceding, -1)
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda n, s: n + s)
    starts = files.select("file", "nth", total.alias("ids")).select(
        "file", "nth", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return docs.join(starts, ["file", "nth"]).select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")

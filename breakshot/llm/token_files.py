"""Token ids in compressed binary files that can be read document by document.

Every part file is a run of zstandard frames, so any zstandard tool can unpack
it.  Each document has a frame of its own, with a checksum, that holds its ids as
little-endian unsigned 32-bit integers.  The last frame is a skippable one with
the seek table: for each document its id, the place and length of its frame and
its number of tokens.

Spark's text writer puts the files in place, in any store that Spark can write to
and with its commit protocol, so retried tasks leave no partial files.  It ends
each row with a newline.  After every document that newline is the content of a
one-byte skippable frame; at the end of the file it closes the seek table's mark.
"""

from __future__ import annotations

import string
import struct
from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from breakshot.llm.shared import by_size, lookup, saved
from breakshot.llm.words import gather, words

SKIPPABLE = 0x184D2A50
NEWLINE_FRAME = struct.pack("<II", SKIPPABLE, 1)
ENTRY = np.dtype([("named", "u1"), ("id", "<i8"), ("start", "<u8"), ("length", "<u8"), ("tokens", "<u4")])
# Number of documents, number of the part file, mark.
FOOTER = "<QQ8s"
FOOTER_SIZE = struct.calcsize(FOOTER)
MARK = b"TOKSEEK\n"
FILE_DOCS = 20_000
# A worker remembers the tokens of so many parts of words, and gives the tokenizer so many joined ones per call.
KNOWN_PARTS, JOINED, CALL = 600_000, 256, 32
# Marks that end many words, and the letters after which they are tokens of their own.
TRAILING, LETTER = string.punctuation, r"[a-z0-9\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}]$"
GAP = "\x01"
# Words with this may hold a special token, which is taken as it is.
SPECIAL = "<|"


class WordTokens:
    """Token ids by word, for tokenizers that never join text across white space.

    Where the tokenizer also keeps letters and marks apart and ignores case, words
    are looked up in lower case and without the marks that end them, so far fewer
    differ.  New ones are encoded many at a time, with a gap character between
    them that has a token of its own.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        alone = {t: self.ids([t])[0] for t in ("a", "A", ".", "a.", GAP)}
        self.plain = alone["a"] == alone["A"] and alone["a."] == alone["a"] + alone["."]
        self.gap = alone[GAP][0] if len(alone[GAP]) == 1 else None
        self.forget()

    def forget(self) -> None:
        """Empty the store of word parts encoded so far."""
        self.known: dict[str, int] = {"": 0}
        self.sizes, self.tokens = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for i in range(0, len(texts), CALL) for e in self.tokenizer.encode_batch_fast(texts[i : i + CALL], add_special_tokens=False)]

    def learn(self, parts: list[str]) -> None:
        """Encode ``parts`` and remember their tokens."""
        alone = [p for p in parts if self.gap is None or GAP in p or SPECIAL in p]
        joined = [p for p in parts if not (self.gap is None or GAP in p or SPECIAL in p)]
        sizes, tokens = [self.sizes], [self.tokens]
        for text in self.ids([f" {GAP} ".join([*joined[i : i + JOINED], ""]) for i in range(0, len(joined), JOINED)]):
            found = np.array(text, np.uint32)
            gaps = np.flatnonzero(found == self.gap)
            sizes.append(np.diff(gaps, prepend=-1) - 1)
            tokens.append(np.delete(found, gaps))
        for text in self.ids(alone):
            sizes.append(np.array([len(text)]))
            tokens.append(np.array(text, np.uint32))
        self.known.update(zip([*joined, *alone], range(len(self.known), len(self.known) + len(parts)), strict=True))
        self.sizes, self.tokens = np.concatenate(sizes), np.concatenate(tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and the tokens of all texts in order."""
        counts, order, distinct = words(texts)
        stems = distinct
        if self.plain:
            low = pc.ascii_lower(distinct)
            cut = pc.ascii_rtrim(low, TRAILING)
            stems = pc.if_else(pc.match_substring(distinct, SPECIAL), distinct, pc.if_else(pc.match_substring_regex(cut, LETTER), cut, low))
        coded = stems.dictionary_encode()
        names = coded.dictionary.to_pylist()
        left = pc.subtract(pc.binary_length(distinct), pc.binary_length(stems)).to_numpy(zero_copy_only=False)
        marked = np.flatnonzero(left)
        ends = [w[-k:] for w, k in zip(distinct.take(pa.array(marked)).to_pylist(), left[marked].tolist(), strict=True)]
        if len(self.known) > KNOWN_PARTS:
            self.forget()
        new = [p for p in {*names, *ends} if p not in self.known]
        if new:
            self.learn(new)
        halves = np.zeros((len(distinct), 2), np.int64)
        halves[:, 0] = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[coded.indices.to_numpy()]
        halves[marked, 1] = [self.known[e] for e in ends]
        halves = halves[order].ravel()
        ends_of = np.r_[0, np.cumsum(self.sizes[halves])][np.r_[0, 2 * np.cumsum(counts)]]
        return np.diff(ends_of), gather(self.sizes, self.tokens, halves)


@lru_cache(maxsize=4)
def load(path: str) -> WordTokens:
    return WordTokens(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every row of ``docs``, each followed by ``end_id``, to new files under ``path``.

    A file holds at most ``FILE_DOCS`` documents.  Files and the documents in them are
    in ascending order of id, null first; rows that repeat an id are ordered by text.  A null text has no token but the end.
    ``tokenizer`` is a vocabulary file of the tokenizers library that drops white
    space, readable under that path by every worker.  An empty table gives no
    documents.  Only the id (a whole number) and text are read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, entries, at, file = load(tokenizer), [], 0, TaskContext.get().partitionId() << 32
        compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress

        def close() -> bytes:
            table = np.array(entries, ENTRY).tobytes() + struct.pack(FOOTER, len(entries), file, MARK)
            return struct.pack("<II", SKIPPABLE, len(table)) + table[:-1]

        for batch in by_size(batches, "text"):
            counts, tokens = encoder.encode(batch.column("text"))
            ends = np.cumsum(counts)
            frames = []
            for doc_id, a, b in zip(batch.column("id").to_pylist(), (ends - counts).tolist(), ends.tolist(), strict=True):
                frame = compress(np.append(tokens[a:b], end_id).astype("<u4").tobytes())
                entries.append((doc_id is not None, doc_id or 0, at, len(frame), b - a + 1))
                at += len(frame) + len(NEWLINE_FRAME) + 1
                frames.append(frame + NEWLINE_FRAME)
                if len(entries) == FILE_DOCS:
                    frames.append(close())
                    entries, at, file = [], 0, file + 1
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
        if entries:
            yield pa.RecordBatch.from_arrays([pa.array([close()], pa.binary())], names=["frame"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    frames = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(pack, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("maxRecordsPerFile", FILE_DOCS + 1).text(path)


def seek_table(content: bytes) -> tuple[int, np.ndarray]:
    """The number of a part file and its table of documents."""
    count, part, mark = struct.unpack_from(FOOTER, content, len(content) - FOOTER_SIZE)
    if mark != MARK:
        raise ValueError("not a token file, or cut off")
    return part, np.frombuffer(content, ENTRY, count, len(content) - FOOTER_SIZE - count * ENTRY.itemsize)


def read_tokens(spark: SparkSession, path: str, only: Collection[int] | None = None) -> DataFrame:
    """``(part, nth, doc_id, ids)`` of the documents under ``path``; ``ids`` are little-endian unsigned 32-bit integers.

    With ``only``, just the frames of documents with these ids are decompressed.
    A frame whose checksum doesn't match raises an error.
    """
    wanted = None if only is None else np.array(sorted(only), np.int64)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("content"):
                content = value.as_buffer().to_pybytes()
                if not content:
                    continue
                part, table = seek_table(content)
                nth = np.arange(len(table)) if wanted is None else np.flatnonzero(np.isin(table["id"], wanted) & (table["named"] == 1))
                decompress = zstandard.ZstdDecompressor().decompress
                for some in np.array_split(nth, max(1, len(nth) // 1000)):
                    ids = [decompress(content[e["start"] : e["start"] + e["length"]]) for e in table[some]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), part), pa.int64()), pa.array(some, pa.int64()),
                         pa.array(table["id"][some], pa.int64(), mask=table["named"][some] == 0), pa.array(ids, pa.binary())],
                        names=["part", "nth", "doc_id", "ids"])

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(unpack, "part long, nth long, doc_id long, ids binary")


def offsets(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of a ``read_tokens`` table.

    ``start`` is the number of ids in all documents before this one: a running sum
    within each part file, on top of the sums of the parts before, of which there
    is one row per file.
    """
    sized = saved(tokens.select("part", "nth", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
    parts = sized.groupBy(F.col("part").alias("of_part")).agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lookup(parts.select("of_part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("before_part")))
    inside = Window.partitionBy("part").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sized.withColumn("before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(parts, F.col("part") == F.col("of_part"))
        .select("doc_id", (F.col("before_part") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )

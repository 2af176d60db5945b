"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint sums the hashes of a text's word shingles bit by bit.  Two
documents are linked if their fingerprints differ in few bits.  Links are found
without comparing all pairs: a fingerprint is cut into segments, and if two
differ in at most ``max_bits`` bits, one of their segments must nearly agree.
Each fingerprint therefore looks up the small Hamming balls around its segments
in a table of segments, and the full distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakshot.llm.components import connected_components
from breakshot.llm.shared import numbered, saved, without

BITS = 64
SHINGLE_SEED = 42
# Bit values of each byte, most significant first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the lower-cased (A-Z) words; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle, 0)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SHINGLE_SEED) for a, b in spans], ">u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    ones = np.bincount(places.ravel(), minlength=8 * 256).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(ones.ravel() * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fp)`` for every row; a null or blank text has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], names=[id_col, "fp"])

    schema = T.StructType([docs.select(id_col).schema[0], T.StructField("fp", T.LongType())])
    return docs.select(id_col, F.col(text_col).cast("binary").alias("text")).mapInArrow(compute, schema)


def segments(count: int) -> list[tuple[int, int]]:
    """``(shift, width)`` of ``count`` nearly equal segments that cover the fingerprint."""
    cuts = [round(i * BITS / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def ball(width: int, radius: int) -> list[int]:
    """Every mask of at most ``radius`` bits in ``width``."""
    return [sum(1 << i for i in flips) for r in range(radius + 1) for flips in combinations(range(width), r)]


def _cut(fps: DataFrame, places: list[tuple[int, int, int, int]]) -> DataFrame:
    """``(fp, segment, value)``: for each (segment, shift, width, mask), those bits of ``fp`` with ``mask`` flipped."""
    rows = F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(p, ("segment", "shift", "width", "mask"), strict=True)]) for p in places])
    return fps.select("fp", F.inline(rows)).select(
        "fp", "segment", F.expr("(shiftrightunsigned(fp, shift) & (shiftleft(1L, width) - 1)) ^ mask").alias("value")
    )


def near_pairs(fps: DataFrame, max_bits: int, segment_count: int = 3, crowded: int = 4096) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints ``fps(fp)`` differing in at most ``max_bits`` bits.

    With ``segment_count`` segments, of two such fingerprints either one of the
    first ``max_bits % segment_count + 1`` segments differs in at most
    ``max_bits // segment_count`` bits, or a later one in fewer.  So a lookup
    needs only those balls.

    A table entry shared by more than ``crowded`` fingerprints would cost the
    square of their number.  Its members are linked through common midpoints
    instead: two fingerprints differ in at most ``max_bits`` bits exactly if some
    value lies within half of that of both.  That costs a fixed number of rows
    for each of them and connects the same fingerprints.
    """
    radius, wide = divmod(max_bits, segment_count)
    cuts = segments(segment_count)
    reach = [radius if k <= wide else radius - 1 for k in range(segment_count)]
    table = _cut(fps, [(k, shift, width, 0) for k, (shift, width) in enumerate(cuts) if reach[k] >= 0])
    asked = _cut(fps, [(k, shift, width, mask) for k, (shift, width) in enumerate(cuts) if reach[k] >= 0 for mask in ball(width, reach[k])])
    asked = asked.withColumnRenamed("fp", "a")
    full = saved(table.groupBy("segment", "value").count().filter(F.col("count") > crowded).select("segment", "value"))
    busy = not full.isEmpty()
    if busy:
        table = table.join(full, ["segment", "value"], "left_anti")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("fp")))
    pairs = (
        asked.join(table, (asked.segment == table.segment) & (asked.value == table.value) & (F.col("a") < F.col("fp")) & (distance <= max_bits))
        .select("a", F.col("fp").alias("b"))
    )
    if busy:
        # Everyone who looks up a crowded entry, its own members included.
        members = asked.join(full, ["segment", "value"], "left_semi").select(F.col("a").alias("fp")).distinct()
        masks = F.array(*[F.lit(_signed(m)) for m in ball(BITS, (max_bits + 1) // 2)])
        halfway = members.select("fp", F.explode(masks).alias("mask")).select(
            "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("midpoint"), (F.bit_count("mask") <= max_bits // 2).alias("close")
        )
        hubs = halfway.groupBy("midpoint").agg(F.min(F.when(F.col("close"), F.col("fp"))).alias("a"), F.count("*").alias("n")).filter("n > 1")
        pairs = pairs.union(halfway.join(hubs, "midpoint").filter("a <> fp").select("a", F.col("fp").alias("b")))
    return pairs


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest
    id reachable over links of at most ``max_bits`` differing bits, the own id
    included.  Texts without a word (null, empty, blank) share fingerprint 0 and
    are linked like any others.  Repeated ids keep one result row each; a null id
    never names a group unless the group has no other.  Only the id and text are
    read, so extra columns don't matter; an empty table gives an empty result.
    """
    marked = saved(fingerprints(docs, shingle, id_col, text_col))
    distinct = saved(marked.groupBy("fp").agg(F.min(id_col).alias("first_id")))
    groups = connected_components(near_pairs(distinct.select("fp"), max_bits))
    linked = groups.join(distinct, groups.node == distinct.fp).select("fp", "component", "first_id")
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_linked = linked.join(least, "component").select("fp", "component_id")
    # Saved, so that the join below can split a fingerprint that many documents share.
    named = saved(
        distinct.join(of_linked, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    )
    return marked.join(named, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, or any one of several such rows; null ids come last."""
    rows = numbered(docs)
    own_id = F.col("row")[id_col]
    keyed = rows.select(F.struct(own_id.isNull().alias("unnamed"), own_id.alias("id"), "row_key").alias("key"), F.col("row")[text_col].alias("text"))
    groups = near_duplicate_groups(keyed, shingle, max_bits, "key", "text")
    return without(rows, groups.filter("key.row_key <> component_id.row_key").select("key.row_key"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask

"""Fill-in-the-middle training texts: cut a text in three and move its middle to the end.

Cuts fall between tokens, here words with the white space before them.  The ends
of a text's tokens are kept as a compressed set of offsets, whose ``select`` finds
the end of the n-th token without a list of tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakshot.llm.shared import long_struct

PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
BITMAP_BYTES = 1 << 13
CUT = ["n", "prefix_chars", "middle_chars"]


class ArrayContainer:
    """A few offsets, as they are."""

    def __init__(self, low: np.ndarray) -> None:
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class BitmapContainer:
    """Many offsets, as one bit each, with the number of bits before every 64."""

    def __init__(self, low: np.ndarray) -> None:
        bits = np.zeros(BITMAP_BYTES * 8, np.uint8)
        bits[low] = 1
        self.bytes = np.packbits(bits, bitorder="little")
        counts = np.bitwise_count(self.bytes.view(np.uint64)).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        bits = np.unpackbits(self.bytes[word * 8 : word * 8 + 8], bitorder="little")
        return word * 64 + int(np.flatnonzero(bits)[rank - self.before[word]])


class RunContainer:
    """Offsets that follow one another, as the first of each run and the number of offsets before it."""

    def __init__(self, low: np.ndarray) -> None:
        self.before = run_starts(low)
        self.first = low[self.before].astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.first[run]) + rank - int(self.before[run])


def run_starts(low: np.ndarray) -> np.ndarray:
    """Where in sorted ``low`` a number doesn't follow the one before it."""
    return np.flatnonzero(np.append(True, np.diff(low) != 1))


def smallest(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The container that takes the least room for sorted ``low``, numbers below 2**16."""
    array, runs = 2 * len(low), 4 * len(run_starts(low))
    if runs < min(array, BITMAP_BYTES):
        return RunContainer(low)
    return ArrayContainer(low) if array <= BITMAP_BYTES else BitmapContainer(low)


class BoundarySet:
    """Sorted, distinct offsets in containers by their upper bits, with the number of offsets before each container."""

    def __init__(self, offsets: np.ndarray) -> None:
        self.high, self.before = np.unique(offsets >> 16, return_index=True)
        self.containers = [smallest(x & 0xFFFF) for x in np.split(offsets, self.before[1:])]
        self.size = len(offsets)

    def select(self, rank: int) -> int:
        """The offset that has ``rank`` smaller ones in the set."""
        nth = int(np.searchsorted(self.before, rank, "right")) - 1
        return (int(self.high[nth]) << 16) + self.containers[nth].select(rank - int(self.before[nth]))


def token_ends(text: np.ndarray) -> np.ndarray:
    """Where the tokens of UTF-8 bytes end: after each word, and after white space at the end of the text."""
    space = (text == 32) | (text - np.uint8(9) < 5)
    inner = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(inner, len(text)) if len(text) else inner


@F.arrow_udf(long_struct(CUT))
def cuts(texts: pa.Array, ones: pa.Array, others: pa.Array) -> pa.Array:
    """Number of tokens, and code points before and between the two cuts that two random numbers choose."""
    found = []
    for value, one, other in zip(texts, ones.to_pylist(), others.to_pylist(), strict=True):
        text = np.frombuffer(value.as_buffer() or b"", np.uint8)
        ends = BoundarySet(token_ends(text))
        n = ends.size
        first, last = (ends.select(k - 1) if k else 0 for k in sorted((one % (n + 1), other % (n + 1))))
        chars = [int(np.count_nonzero(piece & 0xC0 != 0x80)) for piece in (text[:first], text[first:last])]
        found.append((n, *chars))
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=CUT)


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n, form, prefix_chars, middle_chars, output)`` of every row of ``docs``.

    ``rate`` percent of the texts are cut at two random token ends, the rest stay
    ``plain``.  Of the cut ones, ``suffix_first`` percent begin with their suffix
    (``spm``), the others with their prefix (``psm``).  All choices hang on the
    hash of ``seed`` and the id alone, so reruns agree and repeated rows give the
    same output.  ``n`` is the number of tokens.

    Empty texts and texts that hold one of the marks stay plain; a null text is
    an empty one; a null id hashes like an empty id; an empty table gives an empty
    result.  Only the id and text are read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("body"), *[x.alias(f"h{i}") for i, x in enumerate(h, 1)])
    plain = (F.col("body") == "") | F.col("body").rlike(ANY_MARK) | (F.col("h3") % 100 >= rate)
    form = F.when(plain, PLAIN).when(F.col("h4") % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    cut = rows.select(F.col(id_col).alias("id"), "body", form.alias("form"), cuts("body", "h1", "h2").alias("cut"))
    prefix, middle = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    first = F.concat(F.lit(PREFIX), F.substring("body", F.lit(1), prefix))
    last = F.concat(F.lit(SUFFIX), F.substring("body", prefix + middle + 1, F.length("body")))
    moved = F.concat(F.lit(MIDDLE), F.substring("body", prefix + 1, middle))
    output = (
        F.when(F.col("form") == PLAIN, F.col("body"))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(last, first, moved))
        .otherwise(F.concat(first, last, moved))
    )
    known = F.col("form") != PLAIN
    return cut.select(
        F.col("id").alias(id_col), F.col("cut.n").alias("n"), "form",
        F.when(known, prefix).alias("prefix_chars"), F.when(known, middle).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = F.split(output, ANY_MARK)
    return (
        F.when(form == PLAIN, output)
        .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1]))
        .otherwise(F.concat(part[1], part[3], part[2]))
    )


def digests(filled: DataFrame) -> DataFrame:
    """``filled`` with the SHA-256 of each output, and of the text restored from it, in place of the output."""
    text = F.col("output")
    return filled.withColumns(
        {"output_sha256": F.sha2(text, 256), "restored_sha256": F.sha2(restored(text, F.col("form")), 256)}
    ).drop("output")

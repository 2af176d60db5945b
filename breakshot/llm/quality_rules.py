"""Quality rules for text: word statistics, repetition, and divergence from the document's language.

All work is done by DataFrame expressions.  A document's histograms of character
classes and of common words are compared with those of its whole language by
Jensen-Shannon distance; texts unlike their language are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakshot.llm.mixing import BLANK
from breakshot.llm.shared import lookup, numbered, saved, without

# Function words of English, German, French and Spanish, compared as written in lower case.
COMMON_WORDS = (
    "the of and to a in is that for was with on are by it be as at from this "
    "der die und den von zu das mit des für im ein nicht eine als auf "
    "de la le et les des un une du que est pour dans qui sur "
    "el y los se del las por con para en lo"
).split()

# Characters that count as symbols.
SYMBOLS = r"[#*$%&|<>]"

# A 3-word window's key holds a hash of its words above and its position in the
# low bits, as many as the text needs.  Sorted, equal windows are neighbours.
WINDOW_KEYS = """
sort_array(transform(slice(hashes, 1, greatest(size(hashes) - 2, 0)),
    (h, i) -> (xxhash64(h, hashes[i + 1], hashes[i + 2]) & -places) | i))
"""
REPEATED_WINDOWS = """
transform(flatten(array_compact(zip_with(keys, slice(keys, 2, size(keys)),
    (a, b) -> if((a ^ b) >= 0 AND (a ^ b) < places, array(a, b), null)))), k -> k & (places - 1))
"""


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row of counts for each row of ``docs``, with its histograms ``char_counts`` and ``word_counts``.

    Both histograms end in a bin for everything that the others don't count.
    """
    common = F.array(*[F.xxhash64(F.lit(w)) for w in COMMON_WORDS])
    words = docs.select(
        F.col(id_col), F.col(lang_col).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), BLANK), "").alias("words"),
    )
    full_lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = words.select(
        id_col, "lang", F.size("words").cast("long").alias("n_words"),
        F.length("text").alias("chars"),
        F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]")).alias("blanks"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.octet_length("text") - F.length("text")).alias("wide"),
        full_lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.expr("shiftleft(1L, cast(ceil(log2(size(words) + 2)) as int))").alias("places"),
    )
    known = F.filter("hashes", lambda h: h.isin(*[F.xxhash64(F.lit(w)) for w in COMMON_WORDS]))
    keyed = hashed.select("*", F.expr(WINDOW_KEYS).alias("keys"), known.alias("known"))
    found = keyed.select("*", F.expr(REPEATED_WINDOWS).alias("windows"))
    return found.select(
        id_col, "lang", "n_words", (F.col("chars") - F.col("blanks")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("size(array_distinct(flatten(transform(windows, p -> array(p, p + 1, p + 2)))))").cast("long").alias("n_repeat_words"),
        F.array(*[F.col(c).cast("double") for c in ("blanks", "n_symbols", "wide")],
                F.greatest(F.lit(0), F.expr("chars - blanks - n_symbols - wide")).cast("double")).alias("char_counts"),
        F.concat(
            F.transform(common, lambda w: (F.size("known") - F.size(F.array_remove("known", w))).cast("double")),
            F.array((F.col("n_words") - F.size("known")).cast("double")),
        ).alias("word_counts"),
    )


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms with the same bins; null if one is empty."""
    share = lambda values: F.transform(values, lambda v: F.try_divide(v, F.aggregate(values, F.lit(0.0), lambda a, x: a + x)))
    term = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(share(counts), share(reference), lambda x, y: F.when(x.isNotNull() & y.isNotNull(), term(x, y) + term(y, x)))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def judge(
    docs: DataFrame,
    min_words: int = 50,
    max_repeated: float = 0.5,
    guard_words: int = 50,
    settled_words: int = 150,
    max_char_distance: float = 0.25,
    max_word_distance: float = 0.26,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Counts and verdict for every row of ``docs``: ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words, or if more
    than ``max_repeated`` of them lie in 3-word windows that occur again.  Others
    are compared with all texts of their language once they have ``guard_words``
    words.  Word histograms of short texts differ by chance, so their limit is
    higher below ``settled_words`` words and falls to ``max_word_distance`` there,
    by the fifth root of the length.  A null text has no words; a null
    language is a language of its own; repeated rows are judged one by one; an
    empty table gives an empty result.  Only the named columns are read.
    """
    counts = saved(measure(docs, id_col, text_col, lang_col))
    bins = {"char_counts": 4, "word_counts": len(COMMON_WORDS) + 1}
    sums = [F.array(*[F.sum(F.col(c)[i]) for i in range(n)]).alias(c) for c, n in bins.items()]
    languages = lookup(counts.groupBy("lang").agg(*sums).select(F.struct("lang", *bins).alias("all")))
    shortness = F.greatest(F.lit(1.0), settled_words / F.greatest("n_words", F.lit(1)))
    max_words_apart = max_word_distance * F.pow(shortness, F.lit(0.2))
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        counts.join(languages, F.col("lang").eqNullSafe(F.col("all.lang")))
        .withColumn("char_distance", divergence(F.col("char_counts"), F.col("all.char_counts")))
        .withColumn("word_distance", divergence(F.col("word_counts"), F.col("all.word_counts")))
        .withColumn("base_failed", base_failed)
        .withColumn("unlike", (F.col("n_words") >= guard_words) & (
            (F.coalesce("char_distance", F.lit(0.0)) > max_char_distance) | (F.coalesce("word_distance", F.lit(0.0)) > max_words_apart)))
        .select(
            id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & ~F.col("unlike")).alias("kept"), "char_distance", "word_distance",
        )
    )


def passing(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", **options: object) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, each by its own verdict, whatever its id."""
    rows = numbered(docs)
    texts = rows.select("row_key", F.col("row")[text_col].alias("text"), F.col("row")[lang_col].alias("lang"))
    return without(rows, judge(texts, id_col="row_key", **options).filter("not kept"))

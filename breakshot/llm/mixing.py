"""Mixing sources to target weights by repeating or thinning their documents.

Every source gets a target number of words.  The ratio of target to size is its
rate: a document is taken ``floor(rate)`` times, and once more with a probability
equal to the rest, drawn from a hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breakshot.llm.shared import lookup, saved, unused

BLANK = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, BLANK), "")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], total: float, max_rate: float) -> DataFrame:
    """``(source, source_size, target)`` from one row per source, ``sizes(source, source_size)``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total`` times all words in proportion.  A target stops at ``max_rate`` times
    its source's size and its excess goes to the others, again by weight.  The
    sources that stop are those with the least room per unit of weight; in that
    order, running sums give the share that the rest gets.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").cast("binary").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    room = F.col("source_size") * max_rate
    return (
        sizes.withColumn("weight", weight)
        .withColumn("room", room / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(total)))
        .withColumn("free_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("left", F.col("wanted") - F.coalesce(F.sum(room).over(before), F.lit(0.0)))
        # The first source whose share fits fixes the share of all after it.
        .withColumn("share", F.col("left") / F.col("free_weight"))
        .withColumn("share", F.max(F.when(F.col("share") <= F.col("room"), F.col("share"))).over(everything))
        .select("source", "source_size", F.coalesce(F.least(room, F.col("share") * F.col("weight")), room).alias("target"))
    )


def copies(rate: Column, draw: Column) -> Column:
    """How often a document is taken at ``rate``, with ``draw`` uniform in [0, 1)."""
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def draw(id_col: str, seed: Column) -> Column:
    """A number in [0, 1) that depends on the id and seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), seed), 11) / float(1 << 53)


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total: float = 1.5,
    max_rate: float = 2.0,
    seeds: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every row of ``docs`` with ``(size, source_size, target, taken, copies)`` appended.

    ``copies`` is how often the mix takes the document and ``taken`` its words in
    the mix.  Of ``seeds`` hash seeds, each source uses the one whose draws come
    nearest to its target; each document still has the same chance, and reruns
    agree.  A null source is a source of its own; a null or blank text has size 0;
    rows that repeat an id share its draw; an empty table gives an empty result.
    An existing column with one of the new names is replaced.
    """
    narrow = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")))
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = lookup(targets(sizes, weights, total, max_rate).select(F.struct("source", "source_size", "target", rate.alias("rate")).alias("plan")))
    drawn = [F.sum(F.col("size") * copies(F.col("plan.rate"), draw("id", F.lit(k)))).alias(f"seed{k}") for k in range(seeds)]
    tried = narrow.join(plan, F.col("source").eqNullSafe(F.col("plan.source"))).groupBy("plan").agg(*drawn)
    misses = F.array(*[F.struct(F.abs(F.col(f"seed{k}") - F.col("plan.target")).alias("miss"), F.lit(k).alias("seed")) for k in range(seeds)])
    name = unused(docs, "mix_plan")
    chosen = lookup(tried.select(F.struct("plan.*", F.array_min(misses)["seed"].alias("seed")).alias(name)))
    of_source = F.col(name)
    taken = copies(of_source["rate"], draw(id_col, of_source["seed"]))
    size = word_count(F.col(text_col))
    added = {
        "size": size, "source_size": of_source["source_size"], "target": of_source["target"],
        "taken": size * taken, "copies": taken,
    }
    return docs.join(chosen, docs[source_col].eqNullSafe(of_source["source"])).withColumns(added).drop(name)


def mixed(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix`` takes it, with its own columns."""
    plan = mix(docs.select(F.struct(*docs.columns).alias("row"), *[docs[c] for c in {options.get(k, v) for k, v in (("id_col", "doc_id"), ("text_col", "text"), ("source_col", "source"))}]), **options)
    return plan.withColumn("copy", F.explode(F.expr("array_repeat(0, copies)"))).select("row.*")

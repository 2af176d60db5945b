"""Quality classification by document evidence and the record of its site.

A logistic regression on counts of bytes and words rates each document alone.
Sites and their sections add what is known about their other documents: their
mean ratings, shrunk towards the level above (section to site to all) the more,
the fewer documents they have.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakshot.llm.shared import lookup, unused

BYTE_GROUPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\t\r\x0b\x0c", b".,;:'\"()-!?", b"#*$%&|<>{}[]\\^~_=+@/`")


def features(text: bytes | None) -> np.ndarray:
    """Shares of byte groups, and how long, varied and repetitive the words are."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(len(text), 1)
    groups = [counts[list(g)].sum() / size for g in BYTE_GROUPS]
    words = text.split()
    n = max(len(words), 1)
    distinct = len(set(words))
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    # A text of n random words has about n ** 0.85 distinct ones.
    return np.array([*groups, counts[128:].sum() / size, counts[33], np.log1p(n), len(text) / n / 10, min(distinct / n**0.85, 2.0), repeats, n < 5], float) \
        * np.array([1.0] * (len(groups) + 1) + [1 / n] + [1.0] * 5)


@dataclass(frozen=True)
class Model:
    """Weights of a logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(z @ self.weights[1:] + self.weights[0], -30, 30)))


def fit(x: np.ndarray, good: np.ndarray, penalty: float = 1.0, steps: int = 30) -> Model:
    """Newton's method on the penalised likelihood.  Without any row, every probability is 0.5."""
    if not len(x):
        n = len(features(b""))
        return Model(np.zeros(n), np.ones(n), np.zeros(n + 1))
    mean, scale = x.mean(0), x.std(0) + 1e-3
    z = np.c_[np.ones(len(x)), np.clip((x - mean) / scale, -8, 8)]
    ridge = penalty * np.eye(z.shape[1])
    ridge[0, 0] = 1e-3
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (good - p) - ridge @ w)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return Model(mean, scale, w)


def rated(text: Column, model: Model) -> Column:
    """The probability that a text alone is good."""

    @F.arrow_udf(T.DoubleType())
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(np.array([features(t.as_py()) for t in texts])))

    return rate(text.cast("binary"))


def train(docs: DataFrame, labels: DataFrame, max_labels: int, id_col: str, text_col: str) -> Model:
    """Fit on at most ``max_labels`` labelled documents: those with the smallest hashes of their id."""
    known = labels.filter("quality in (0, 1)").select(F.col(id_col).alias("labelled_id"), F.col("quality").alias("good"))
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "good").limit(max_labels)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()).tolist() for t in texts], pa.list_(pa.float64()))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = texts.join(chosen, F.col("id") == F.col("labelled_id")).select(measure("text").alias("x"), "good").toPandas()
    return fit(np.array(rows.x.tolist()), rows.good.to_numpy(float))


def log_odds(p: Column) -> Column:
    clipped = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(clipped / (1 - clipped))


def site_records(ratings: DataFrame, strength: float) -> DataFrame:
    """``record(site, section, standing)``: the log-odds that a section adds to those of all documents.

    ``ratings(site, section, p)`` are summed by section first, so that a site with
    a large share of all documents costs no more than others.  A level of n
    documents keeps n / (n + ``strength``) of its own mean.
    """
    sections = ratings.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("total"))
    sites = sections.groupBy(F.col("site").alias("of_site")).agg(F.sum("n").alias("site_n"), F.sum("total").alias("site_total"))
    overall = sections.agg((F.sum("total") / F.sum("n")).alias("overall"))
    site_mean = (F.col("site_total") + strength * F.col("overall")) / (F.col("site_n") + strength)
    section_mean = (F.col("total") + strength * site_mean) / (F.col("n") + strength)
    return (
        sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).join(F.broadcast(overall))
        .select(F.struct("site", "section", (log_odds(section_mean) - log_odds(F.col("overall"))).alias("standing")).alias("record"))
    )


def classify(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    strength: float = 50.0,
    max_labels: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    section_col: str = "lang",
) -> DataFrame:
    """Every row of ``docs`` with ``(doc_quality, site_standing, quality, kept)`` appended.

    ``doc_quality`` is the text's own probability of being good, ``site_standing``
    the log-odds that its site and section add, ``quality`` both together.  Null
    sites and sections count as sites and sections of their own; null texts are
    rated as empty ones; repeated rows are rated alike; without usable labels all
    texts get the same rating and are kept; an empty table gives an empty result.
    An existing column with one of the new names is replaced.
    """
    model = train(docs, labels, max_labels, id_col, text_col)
    text = F.col(text_col)
    ratings = docs.select(F.col(site_col).alias("site"), F.col(section_col).alias("section"), rated(text, model).alias("p"))
    name = unused(docs, "record")
    records, record = lookup(site_records(ratings, strength).withColumnRenamed("record", name)), F.col(name)
    same = docs[site_col].eqNullSafe(record["site"]) & docs[section_col].eqNullSafe(record["section"])
    judged = docs.join(records, same).withColumn("doc_quality", rated(text, model)).withColumn("site_standing", record["standing"])
    quality = 1 / (1 + F.exp(-(log_odds(F.col("doc_quality")) + F.col("site_standing"))))
    return judged.withColumn("quality", quality).withColumn("kept", F.col("quality") >= threshold).drop(name)


def good_documents(docs: DataFrame, labels: DataFrame, **options: object) -> DataFrame:
    """The rows of ``docs`` that ``classify`` keeps, with their own columns."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), *[F.col(options.get(k, v)) for k, v in NEEDED.items()])
    return classify(packed, labels, **options).filter("kept").select("row.*")


NEEDED = {"id_col": "doc_id", "text_col": "text", "site_col": "source", "section_col": "lang"}

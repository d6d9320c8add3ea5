"""Document quality from its text and from the company it keeps.

A linear classifier reads surface features of the text: shares of character classes,
repeated words, length. Its verdicts are summed per host and per path of a host, and
each site's rate of good documents is estimated by empirical Bayes: a path shrinks
towards its host, a host towards the whole corpus, the more so the fewer documents it
has. How strongly is learned from how much sites really differ. A document's score
joins its own evidence with the rate of its path, to which it does not count itself.
"""

from __future__ import annotations

import math
import operator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm.batches import few_at_once
from profileflow.session import stored
from profileflow.sources.tables import read_table

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
KEEP_FROM = 0.5
CHARACTERS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:'\"?-()", "!", "|", "#$%&*+/<=>@[\\]^_`{}~"]


def _classes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for number, characters in enumerate(CHARACTERS, 1):
        table[list(characters.encode())] = number
    return table


CLASS = _classes()


def features(text: str | None) -> list[float]:
    """Shares of character classes and of repeated words, and the logarithm of the length."""
    data, words = (text or "").encode(), (text or "").split()
    counts = np.bincount(CLASS[np.frombuffer(data, np.uint8)], minlength=len(CHARACTERS) + 1)
    some = max(1, len(words))
    again = sum(map(operator.eq, words, words[1:])) / some
    return [*(counts / max(1, len(data))), again, min(1.0, 20 * again), len(set(words)) / some, math.log1p(len(words))]


def fit(rows: np.ndarray, good: np.ndarray, rounds: int = 25, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method.

    With labels of one kind only there is nothing to tell apart, and all weights are 0.
    """
    if len(good) == 0 or good.min() == good.max():
        return np.zeros(len(features("")) + 1)
    scale = rows.std(axis=0) + 1e-6
    x = np.column_stack([(rows - rows.mean(axis=0)) / scale, np.ones(len(rows))])
    w, penalty = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, ridge), 1e-6)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - good) + penalty * w)
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * rows.mean(axis=0) / scale).sum())


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Weights, and the log odds of a good document among those trained on."""
    chosen = (labels.where("quality is not null and doc_id is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", "quality"))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    rows = sample.select(measured("text").alias("x"), "quality").toPandas()
    good = rows["quality"].to_numpy(float)
    share = (good.sum() + 1) / (len(good) + 2)
    return fit(np.array(rows["x"].tolist()), good), math.log(share / (1 - share))


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents a prior is worth, from the spread of rates (n, good) around it."""
    r = groups.agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - prior) ** 2).alias("spread"),
                   F.sum(prior * (1 - prior)).alias("chance"), F.sum("n").alias("n"),
                   F.sum(F.col("n").cast("double") ** 2).alias("squares"), F.count(F.lit(1)).alias("groups")).first()
    if not r.n or r.n * r.n <= r.squares:
        return 1.0
    between = (r.spread - r.chance) / (r.n - r.squares / r.n)
    return min(1e6, max(1.0, r.chance / r.groups / between - 1)) if between > 0 else 1e6


def score(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``row`` (all columns of ``docs``), evidence, site_rate and quality for each row.

    ``evidence`` is the log likelihood ratio of the text alone, ``site_rate`` the
    expected share of good documents on its path, and ``quality`` the chance that the
    document is good. NULL hosts and paths form groups of their own.
    """
    weights, prior = train(few_at_once(docs), labels)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: float(np.dot(weights[:-1], features(text)) + weights[-1]))

    judged = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), F.col(path).alias("path"),
                         (judge("text") - prior).alias("evidence"))
    good = _sigmoid(F.col("evidence") + prior)
    paths = stored(judged.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(good).alias("good")),
                   "quality-paths")
    hosts = stored(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), "quality-hosts")
    whole = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    rate = ((whole.good or 0.0) + 1) / ((whole.n or 0) + 2)
    host_weight = _strength(hosts, F.lit(rate))
    named = hosts.select(F.col("host").alias("h"), F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    sites = paths.join(named, F.col("host").eqNullSafe(F.col("h"))).drop("h")
    path_weight = _strength(sites, (host_weight * rate + F.col("host_good")) / (host_weight + F.col("host_n")))
    sites = stored(sites.select(F.col("host").alias("h"), F.col("path").alias("p"),
                                "n", "good", "host_n", "host_good"), "quality-sites")
    host_rate = (host_weight * rate + F.col("host_good") - good) / (host_weight + F.col("host_n") - 1)
    site_rate = (path_weight * host_rate + F.col("good") - good) / (path_weight + F.col("n") - 1)
    return (judged.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
            .select("row", "evidence", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), site_rate)).alias("site_rate"))
            .withColumn("quality", _sigmoid(F.col("evidence") + _logit(F.col("site_rate")))))


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` without the rows whose quality is under ``keep_from``."""
    return score(docs, labels).where(F.col("quality") >= keep_from).select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evidence, site rate and quality of each document, and whether it is kept."""
    return score(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")).select(
        "row.doc_id", "row.source", "row.lang", "evidence", "site_rate", "quality",
        (F.col("quality") >= KEEP_FROM).alias("kept"))

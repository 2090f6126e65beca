"""Document quality from a classifier and from what is known of the document's site.

A logistic classifier over a text's measures gives each document evidence of
its own. Labels of other documents, never its own, say how good a site is: each host's share
of good documents is shrunk toward the share of all, and each path's share
toward its host's, the more the fewer labels there are. How strongly is
estimated from how much the hosts (paths) really differ. Both kinds of
evidence are added as log-odds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.quality_rules import measured
from tallyfold.llm.samples import bounded_sample
from tallyfold.plans.workspace import stored
from tallyfold.sources.tables import read_table

# What the classifier sees of a text: SQL over its measures.
FEATURES = (
    "n_symbols / greatest(word_chars, 1)",
    "sqrt(n_symbols / greatest(word_chars, 1))",
    "n_upper / greatest(word_chars, 1)",
    "n_repeat_words / greatest(n_words, 1)",
    "n_dup_lines / greatest(n_lines, 1)",
    "least(word_chars / greatest(n_words, 1), 20) / 20",
    "log1p(n_words) / 10",
)


def fit_classifier(labelled: DataFrame, sample_rows: int = 20_000, steps: int = 40) -> Column:
    """Log-odds of a good document as a column over the measures.

    Logistic regression by Newton steps on about ``sample_rows`` of the rows
    ``doc, good`` with the measures. With labels of one kind only, the result is constant.
    """
    columns = [F.expr(f"cast({f} as double)").alias(f"f{i}") for i, f in enumerate(FEATURES)]
    data = bounded_sample(labelled, "doc", sample_rows).orderBy("doc").select(F.col("good").cast("double"), *columns).toPandas()
    rows = np.column_stack([np.ones(len(data)), data.to_numpy()[:, 1:]])
    wanted, weights = data.to_numpy()[:, 0], np.zeros(rows.shape[1])
    penalty = np.diag([1e-6, *[0.1] * len(FEATURES)])
    for _ in range(steps if len(data) else 0):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - wanted) + penalty @ weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty
        step = np.linalg.solve(curve + 1e-6 * np.eye(len(weights)), slope)
        weights -= step / max(1.0, np.abs(step).max() / 4)
    odds = F.lit(float(np.clip(weights[0], -30, 30)))
    for weight, feature in zip(weights[1:], FEATURES):
        odds = odds + F.lit(float(weight)) * F.expr(f"cast({feature} as double)")
    return odds


def _strength(groups: DataFrame, good: str, total: str, expected: str) -> float:
    """How many labels the expected share is worth, by the method of moments over all groups.

    Compares how far the groups' shares really are from the expected ones with
    what chance alone would give.
    """
    chance = F.col(expected) * (1 - F.col(expected))
    row = groups.where(f"{total} > 1").agg(
        F.sum(F.pow(F.col(good) - F.col(total) * F.col(expected), 2)).alias("seen"),
        F.sum(F.col(total) * chance).alias("by_chance"),
        F.sum(F.col(total) * (F.col(total) - 1) * chance).alias("by_group"),
    ).first()
    if not row["by_group"]:
        return 10.0
    shared = (row["seen"] - row["by_chance"]) / row["by_group"]
    return float(np.clip(1 / max(shared, 1e-9) - 1, 1.0, 10_000.0))


@dataclass(frozen=True)
class Sites:
    """Labels of each host (``host, host_good, host_total``) and path (``host, path, good, total``).

    ``overall`` is the share of good documents everywhere, and the weights say
    how many labels the share of the level above is worth.
    """

    hosts: DataFrame
    paths: DataFrame
    overall: float
    host_weight: float
    path_weight: float


def count_sites(labelled: DataFrame, host: str, path: str) -> Sites:
    """Count the labels by path first and then by host, so that a host with very many documents is never gathered."""
    paths = labelled.groupBy(host, path).agg(F.count_if("good").alias("good"), F.count("*").alias("total"))
    hosts = paths.groupBy(host).agg(F.sum("good").alias("host_good"), F.sum("total").alias("host_total"))
    row = hosts.agg(F.sum("host_good"), F.sum("host_total")).first()
    overall = ((row[0] or 0) + 1) / ((row[1] or 0) + 2)
    hosts = hosts.withColumn("overall", F.lit(overall))
    weight = _strength(hosts, "host_good", "host_total", "overall")
    shares = hosts.select(
        F.col(host).alias("of_host"), ((F.col("host_good") + weight * overall) / (F.col("host_total") + weight)).alias("host_quality")
    )
    path_weight = _strength(paths.join(shares, F.col(host).eqNullSafe(F.col("of_host"))), "good", "total", "host_quality")
    return Sites(hosts.drop("overall"), paths, overall, weight, path_weight)


def score_quality(
    docs: DataFrame, labels: DataFrame, host: str, path: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, text_quality, host_quality, path_quality, quality`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``good`` (boolean). Qualities are
    probabilities. A document's own label isn't counted for its host and path.
    A host or path without other labels has the quality of the level above it,
    and null is a host or path like others. Null and empty texts are scored by
    their measures, an empty table gives no rows, and without labels all
    qualities are a half. ``doc_id`` must be unique.
    """
    sites = docs.select(F.col(doc_id).alias("doc"), F.col(host).alias("host"), F.col(path).alias("path"))
    rows = stored(measured(docs, doc_id, text).withColumnRenamed(doc_id, "doc").join(sites, "doc"), "site-measures")
    known = labels.where("good is not null").select(F.col(doc_id).alias("doc"), "good")
    labelled = rows.join(known, "doc")
    odds = fit_classifier(labelled)
    counted = count_sites(labelled, "host", "path")
    hosts = counted.hosts.withColumnRenamed("host", "h")
    paths = counted.paths.withColumnsRenamed({"host": "ph", "path": "pp"})
    joined = rows.join(known.withColumnRenamed("good", "own"), "doc", "left").join(hosts, F.col("host").eqNullSafe(F.col("h")), "left").join(
        paths, F.col("host").eqNullSafe(F.col("ph")) & F.col("path").eqNullSafe(F.col("pp")), "left"
    )

    def others(good: str, total: str, weight: float, above: Column | float) -> Column:
        """The share of good ones among the labels of other documents, shrunk toward the level above."""
        own_good, own = F.coalesce(F.col("own").cast("int"), F.lit(0)), F.col("own").isNotNull().cast("int")
        return (F.coalesce(good, F.lit(0)) - own_good + weight * above) / (F.coalesce(total, F.lit(0)) - own + weight)

    overall = counted.overall
    host_quality = others("host_good", "host_total", counted.host_weight, F.lit(overall))
    path_quality = others("good", "total", counted.path_weight, host_quality)
    site_odds = F.ln(path_quality / (1 - path_quality)) - float(np.log(overall / (1 - overall)))
    chance = lambda x: 1 / (1 + F.exp(-x))
    return joined.select(
        F.col("doc").alias(doc_id),
        chance(odds).alias("text_quality"),
        host_quality.alias("host_quality"),
        path_quality.alias("path_quality"),
        chance(odds + site_odds).alias("quality"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, with its source as host and the language below it as path."""
    labels = read_table(spark, tables_dir, "labels").where("quality in (0, 1)")
    scored = score_quality(
        read_table(spark, tables_dir, "documents"),
        labels.select("doc_id", (F.col("quality") == 1).alias("good")),
        host="source",
        path="lang",
    )
    return scored.withColumn("kept", F.col("quality") >= 0.5)

"""Allowing and blocking URLs: explicit rules first, else logistic regression on character n-grams.

The classifier hashes the n-grams of host and path and is trained from a small
table of labelled URLs. Everything runs as column expressions and Spark ML on
the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host, then a path that begins with a slash; it covers subdomains and longer paths."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ngrams(host: Column, path: Column, sizes: Sequence[int] = (4, 5, 6)) -> Column:
    """Character n-grams of host and path, each between marks for its ends and with digits made alike."""
    text = F.concat(F.lit("^"), host, F.lit("$"), F.translate(path, "0123456789", "0000000000"), F.lit("$"))
    grams = [F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda i, n=n: F.substring(text, i, n)))
             .otherwise(F.array().cast("array<string>")) for n in sizes]
    return F.concat(*grams)


def train(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked") -> PipelineModel:
    """Fit on labelled URLs; ``label_col`` is 1 for URLs to block. Rows with a null are skipped."""
    url = F.col(url_col)
    rows = labelled.where(url.isNotNull() & F.col(label_col).isNotNull()).select(
        ngrams(host_of(url), path_of(url)).alias("grams"), F.col(label_col).cast("double").alias("label"))
    return Pipeline(stages=[HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
                            LogisticRegression(regParam=0.005, maxIter=100)]).fit(rows)


def judge(pages: DataFrame, model: PipelineModel, rules: Sequence[UrlRule] = (), id_col: str = "page_id", url_col: str = "url",
          block_from: float = 0.5) -> DataFrame:
    """``(id_col, host, path, rule, verdict, score)`` per row.

    The longest rule that fits decides; without one, URLs whose ``score``
    (probability that they belong blocked) reaches ``block_from`` are blocked.
    A null or malformed URL has an empty host and path and is allowed.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("grams", ngrams(F.col("host"), F.col("path")))
    ordered = sorted(rules, key=lambda r: len(r.pattern), reverse=True)
    found = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    rule = F.coalesce(*found, F.lit(None).cast("struct<pattern:string,verdict:string>"))
    score = vector_to_array("probability")[1]
    guess = F.when((score >= block_from) & (F.col("host") != ""), "block").otherwise("allow")
    return (model.transform(rows).withColumn("fit", rule).select(
        F.col("id").alias(id_col), "host", "path", F.col("fit.pattern").alias("rule"), F.coalesce(F.col("fit.verdict"), guess).alias("verdict"), score.alias("score")))

"""Allowing and blocking URLs by rules, and by a trained model where no rule fits.

A rule names a host and a path prefix, fits the host with all of its subdomains, and the
longest fitting rule wins. Other URLs are judged by logistic regression over hashed
character n-grams of their host and path.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the web corpus: verdict, host, path prefix.
CORPUS_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Labelled URLs that the model learns from at most.
TRAINING_ROWS = 20_000
#: Coordinates of the hashed n-grams.
SPACE = 1 << 16


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The verdict and text of the longest rule that fits, else null. Of equal lengths, the longer host wins."""
    fitting = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        fitting = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))).otherwise(fitting)
    return fitting


def character_ngrams(text: Column, mark: str, sizes: tuple[int, ...] = (3, 4)) -> Column:
    """The text's n-grams, each with ``mark`` before it; ``^`` and ``$`` stand at its ends."""
    closed = F.concat(F.lit("^"), text, F.lit("$"))
    grams = [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(closed) - (n - 1), F.lit(1))),
            lambda i, n=n: F.concat(F.lit(mark), closed.substr(i, F.lit(n))),
        )
        for n in sizes
    ]
    return F.concat(*grams)


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """Learn from a small table of URLs (host, path, label; 1: block).

    At most ``rows`` distinct URLs are used, those of the smallest hashes. None if the table
    holds only one label or no row.
    """
    known = labelled.select("host", "path", F.col("label").cast("double").alias("label")).where("label IS NOT NULL").distinct()
    chosen = known.orderBy(F.xxhash64("host", "path"), "label").limit(rows)
    grams = chosen.withColumn("grams", F.concat(character_ngrams(F.col("host"), "h"), character_ngrams(F.col("path"), "p")))
    if grams.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=SPACE, binary=True)
    return Pipeline(stages=[hashed, LogisticRegression(regParam=0.001, maxIter=50)]).fit(grams)


def judge_urls(pages: DataFrame, model: PipelineModel | None, rules: list[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score``.

    ``score`` is the model's probability of block, null where a rule decides or without a
    model; the model's verdict is block from 0.5 on. A null URL, or one without ``://``, has
    an empty host and path, and no rule fits it. Existing columns of these names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "score")
    kept = pages.drop(*added)
    split = kept.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    ruled = split.withColumn("_fit", longest_rule(F.col("host"), F.col("path"), rules))
    score = F.lit(None).cast("double")
    if model is not None:
        hashing, regression = model.stages
        # As a plain expression on the hashed n-grams, one row stays one row.
        ruled = ruled.withColumn("_grams", F.when(F.col("_fit").isNull(), F.concat(character_ngrams(F.col("host"), "h"), character_ngrams(F.col("path"), "p"))).otherwise(F.array().cast("array<string>")))
        hashed = hashing.copy({hashing.inputCol: "_grams", hashing.outputCol: "_features"}).transform(ruled)
        names = {"featuresCol": "_features", "probabilityCol": "_probability", "rawPredictionCol": "_raw", "predictionCol": "_prediction"}
        ruled = regression.copy({regression.getParam(k): v for k, v in names.items()}).transform(hashed)
        score = F.element_at(vector_to_array("_probability"), 2)
    judged = ruled.withColumn("score", F.when(F.col("_fit").isNull(), score))
    judged = judged.withColumns(
        {"rule": F.col("_fit.rule"), "verdict": F.coalesce(F.col("_fit.verdict"), F.when(F.col("score") >= 0.5, "block").otherwise("allow"))}
    )
    return judged.select(*kept.columns, *added)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on all pages; the URLs that a rule fits are the labelled table that the model learns from."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    split = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fit = longest_rule(F.col("host"), F.col("path"), CORPUS_RULES)
    labelled = split.withColumn("label", F.when(fit["verdict"] == "block", 1).when(fit["verdict"] == "allow", 0))
    return judge_urls(pages, train(labelled), CORPUS_RULES).select("page_id", "host", "path", "rule", "verdict", "score")

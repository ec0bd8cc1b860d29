"""URL filter: explicit rules first, boosted trees for the rest.

The trees judge lexical features of a URL: lengths, depth, digits, entropy,
parameters, and how often URLs with the same host suffix were blocked among
the labelled ones. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.operators.joins import small_side

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
FEATURES = [
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digits", "hyphens", "entropy", "params",
    "has_fragment", "suffix_rate", "domain_rate",
]


def url_parts(url: str) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without a `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits `host` or a parent domain of it, and the start of `path`."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, path = rule.partition("/")
        fits = (F.col("host") == domain) | F.col("host").endswith(f".{domain}")
        found.append(F.when(fits & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def with_features(urls: DataFrame) -> DataFrame:
    """Lexical features of `url`, `host` and `path`, and the host's suffixes."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    share = lambda letter: (F.length(url) - F.length(F.replace(url, letter, F.lit("")))) / length
    part = lambda letter: F.when(share(letter) > 0, -share(letter) * F.log2(share(letter))).otherwise(0.0)
    return urls.withColumns(
        {
            "url_length": F.length(url),
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "host_depth": F.regexp_count("host", F.lit(r"\.")),
            "path_depth": F.regexp_count("path", F.lit("/[^/]")),
            "digits": F.regexp_count(url, F.lit("[0-9]")) / length,
            "hyphens": F.regexp_count(url, F.lit("[-_]")),
            "entropy": F.aggregate(F.transform(letters, part), F.lit(0.0), lambda a, b: a + b),
            "params": F.regexp_count(url, F.lit("[?&][^=&#]*=")),
            "has_fragment": F.contains(url, F.lit("#")).cast("int"),
            "suffix": F.substring_index("host", ".", -1),
            "domain": F.substring_index("host", ".", -2),
        }
    )


@dataclass
class UrlModel:
    """Fitted trees with the suffix statistics; `only` is the verdict where one label was seen."""

    trees: GBTClassificationModel | None
    rates: dict[str, DataFrame]
    prior: float
    only: str

    def prepare(self, urls: DataFrame) -> DataFrame:
        """Add the suffix statistics and the feature vector."""
        found = with_features(urls)
        for name, rates in self.rates.items():
            found = found.join(small_side(rates, 200_000), name, "left")
            found = found.withColumn(f"{name}_rate", F.coalesce(f"{name}_rate", F.lit(self.prior)))
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def train(labelled: DataFrame, max_rows: int = 20_000, rounds: int = 15) -> UrlModel:
    """Fit trees on `url`, `host`, `path` and `blocked` (0 or 1).

    Repeated URLs count once. The suffix statistics come from all of them; of
    more than `max_rows`, the trees are fitted on those with the lowest hash.
    """
    rows = labelled.where("blocked is not null").groupBy("url", "host", "path").agg(F.max("blocked").alias("blocked"))
    seen = with_features(rows).groupBy("suffix", "domain").agg(F.count(F.lit(1)).alias("n"), F.sum("blocked").alias("blocked"))
    seen = seen.checkpoint()
    count, blocked = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum("blocked")).first()
    prior = (blocked or 0) / max(count, 1)
    rates = {
        name: seen.groupBy(name).agg(((F.sum("blocked") + 5 * prior) / (F.sum("n") + 5)).alias(f"{name}_rate"))
        for name in ("suffix", "domain")
    }
    model = UrlModel(None, rates, prior, "block" if prior > 0.5 else "allow")
    if 0 < prior < 1:
        trees = GBTClassifier(labelCol="blocked", maxIter=rounds, maxDepth=4, seed=1)
        sample = rows.orderBy(F.xxhash64("url"), "url").limit(max_rows)
        ready = model.prepare(sample).select("features", "blocked").cache()
        model.trees = trees.fit(ready)
        ready.unpersist()
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, url_col: str = "url") -> DataFrame:
    """The pages with `host`, `path`, `rule` and `verdict` (allow or block) added.

    A rule is a domain and the start of a path; the longest that fits decides.
    URLs decided by a rule are the labelled ones from which the trees learn to
    judge the others. A null URL or one without `://` has an empty host and
    path and is judged by the trees. Columns named like an added one are
    replaced; every row is kept.
    """
    added = ("host", "path", "rule", "verdict")
    host, path = url_parts(url_col)
    parts = pages.drop(*added).withColumns({"host": host, "path": path}).withColumn("rule", matching_rule(rules))
    blocked = [rule for rule, verdict in rules.items() if verdict == "block"]
    labelled = parts.where("rule is not null").select(
        F.col(url_col).alias("url"), "host", "path", F.col("rule").isin(blocked).cast("int").alias("blocked")
    )
    model = train(labelled)
    kept = F.struct(*parts.columns).alias("page")
    ready = parts.select(kept, F.col(url_col).alias("url"), "host", "path")
    if model.trees:
        judged = model.trees.transform(model.prepare(ready))
        guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:
        judged, guess = ready, F.lit(model.only)
    by_rule = F.when(F.col("page.rule").isNull(), guess).when(F.col("page.rule").isin(blocked), "block").otherwise("allow")
    return judged.select("page.*", by_rule.alias("verdict"))


def urls_query(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page of the folder."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")

"""Secret scan with a random forest that removes false positives.

Every long run of key-like characters is a finding, and so is every value that
is assigned to the name of a credential. The forest judges its length, the changes between kinds of characters, how much of it dictionary
words cover, whether it is part of a path, and the words next to it.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.operators.joins import small_side
from brandpulse.session import work_root

# A long run of key-like characters; an equals sign belongs to it only as padding at the end.
CANDIDATE = "[A-Za-z0-9+/_-]{16,}(?:==?(?![A-Za-z0-9+/_=\"'`-]))?"
CREDENTIAL = "(?i)(token|secret|passw|pwd|credential|auth|bearer|(api|access|private|secret|signing|encryption)[ _-]?key)"
HARMLESS = "(?i)(sha|md5|hash|commit|checksum|digest|uuid|isbn|order|card|phone|version|example|sample|dummy)"
# A sentence that continues behind a value.
GOES_ON = "^[ \\t]+[A-Za-z]"
ASSIGNED = "[:=]\\s*[\"'`]?$"
# A value of any length and signs after a credential's name and `:` or `=`. The first two conditions are quick to fail.
NAMED_VALUE = (
    "(?<=[:=\\s\"'`])(?<=[:=][ \\t]{0,20}[\"'`]?)(?<=" + CREDENTIAL.replace("(?i)(", "(?i:")
    + "[\\w\"']{0,40}[ \\t]{0,20}[:=]{1,2}[ \\t]{0,20}[\"'`]?)"
    "(?:(?<=\")(?:[^\"\\\\\\r\\n]|\\\\.)++(?=\")|(?<=')(?:[^'\\\\\\r\\n]|\\\\.)++(?=')"
    "|(?![:=])[^\\s\"'`]*[^\\s\"'`,;.)}\\]>])"
)
FINDING = f"{NAMED_VALUE}|{CANDIDATE}"
# Frequent English words, endings and words of code.
DICTIONARY = (
    "about|above|after|again|also|because|before|between|class|code|could|data|default|each|example|file|first|from|"
    "function|have|header|here|http|image|index|info|into|list|make|message|more|name|number|object|only|other|page|"
    "path|people|request|response|return|should|some|string|system|table|test|text|than|that|their|them|then|there|"
    "these|they|thing|this|time|type|under|user|value|very|version|were|what|when|where|which|will|with|word|work|"
    "would|year|your|able|ance|edly|ence|ical|ible|less|ment|ness|ship|tion|the|and|ing|for|her|his|not|out|are|was|ent"
)
FEATURES = [
    "length", "changes", "digits", "capitals", "covered", "in_path", "credential_near", "harmless_near", "assigned", "quoted",
    "goes_on",
]
MASK = "[SECRET]"
# Shorter secrets are masked only where they stand alone, not inside other words.
LONG_SECRET = 16


def find_candidates(documents: DataFrame) -> DataFrame:
    """Key-like runs and named values of `text`: `key`, `start` (in characters), `value`, and the text just `before` and `after`."""
    found = documents.withColumn("values", F.regexp_extract_all("text", F.lit(FINDING), F.lit(0))).where(F.size("values") > 0)
    # The text between the runs: piece k lies before run k.
    found = found.withColumn("pieces", F.split("text", FINDING, -1)).withColumn(
        "around",
        F.transform("pieces", lambda x: F.struct(F.length(x).alias("size"), F.substring(x, 1, 40).alias("head"), F.right(x, F.lit(60)).alias("tail"))),
    )
    found = found.withColumns({"gap": F.col("around.size"), "run": F.transform("values", F.length)})
    starts = F.aggregate(
        F.arrays_zip("gap", "run"),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda seen, x: F.struct(
            (seen["at"] + x["gap"] + F.coalesce(x["run"], F.lit(0))).alias("at"),
            F.concat(seen["starts"], F.array(seen["at"] + x["gap"])).alias("starts"),
        ),
    )["starts"]
    # The text before a run goes on into the run before it.
    earlier = lambda k: F.concat(F.coalesce(F.get("around", k - 1)["tail"], F.lit("")), F.coalesce(F.get("values", k - 1), F.lit("")))
    before = F.transform("around", lambda x, k: F.right(F.concat(earlier(k), x["tail"]), F.lit(60)))
    found = found.select("doc_id", "key", "around", before.alias("before"), starts.alias("starts"), F.posexplode("values").alias("k", "value"))
    at = lambda name, k: F.get(F.col(name), k)
    return found.select(
        "doc_id", "key", "value", at("starts", F.col("k")).alias("start"),
        at("before", F.col("k")).alias("before"), at("around", F.col("k") + 1)["head"].alias("after"),
    )


def with_features(findings: DataFrame) -> DataFrame:
    value, length = F.col("value"), F.length("value")
    near = F.regexp_extract("before", r"(\S*\s*\S*\s*\S*)$", 1)
    flag = lambda x: x.cast("double")
    return findings.withColumns(
        {
            "length": length.cast("double"),
            "changes": F.regexp_count(value, F.lit("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]")) / length,
            "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
            "capitals": F.regexp_count(value, F.lit("[A-Z]")) / length,
            "covered": 1 - F.length(F.regexp_replace(F.lower(value), DICTIONARY, "")) / length,
            "in_path": flag(value.rlike("/[a-z]+/|^/") | F.col("before").rlike(r"[./:\\]$") | F.col("after").rlike(r"^\.[a-z]")),
            "credential_near": flag(near.rlike(CREDENTIAL)),
            "harmless_near": flag(near.rlike(HARMLESS)),
            "assigned": flag(F.col("before").rlike(ASSIGNED)),
            "quoted": flag(F.col("before").rlike("[\"'`]$")),
            "goes_on": flag(F.col("after").rlike(GOES_ON)),
        }
    )


def label_clear_cases(findings: DataFrame) -> Column:
    """1 for a value assigned to a credential, 0 for other plain words, numbers and paths, else null.

    A plain word counts as the whole value only if no sentence goes on behind it.

    These are the labelled findings to start from when no reviewed ones exist.
    """
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    named = F.col("before").rlike(CREDENTIAL + "[\\w\"']*\\s*" + ASSIGNED)
    whole = mixed | ~F.coalesce(F.col("after"), F.lit("")).rlike(GOES_ON)
    return F.when(named & whole, 1).when(~mixed, 0).when(F.col("value").rlike("/[a-z]+/") & ~named, 0)


def judge_findings(findings: DataFrame, labelled: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """The findings with `score` (0 to 1) and `is_secret` added.

    `labelled` has the columns of the findings and `label` (1 for a secret).
    Equal cases count once; of more than `max_rows` of either label, those
    with the lowest hash are taken. With one label only, all findings get it;
    without any, all count as secrets.
    """
    names = ["value", "before", "after"]
    rows = labelled.where("label is not null").groupBy(*names).agg(F.max("label").alias("label"))
    order = [F.xxhash64(*names), *names]
    sample = [rows.where(F.col("label") == k).orderBy(*order).limit(max_rows) for k in (0, 1)]
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = vectors.transform(with_features(sample[0].union(sample[1]))).select("features", "label").cache()
    labels = {r.label for r in sample.select("label").distinct().collect()}
    if len(labels) < 2:
        only = float(labels.pop()) if labels else 1.0
        return findings.withColumns({"score": F.lit(only), "is_secret": F.lit(only == 1)})
    forest = RandomForestClassifier(labelCol="label", numTrees=20, maxDepth=6, seed=1).fit(sample)
    sample.unpersist()
    judged = forest.transform(vectors.transform(with_features(findings)))
    score = vector_to_array("probability")[1]
    return judged.select(*findings.columns, score.alias("score")).withColumn("is_secret", F.col("score") >= 0.5)


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All findings in the `text` of the documents, judged.

    Returns doc_id, key (a hash of the row), start, value, before, after,
    score and is_secret. Null and empty texts have no findings; repeated rows
    repeat theirs. Without `labelled` findings, the clear cases among the
    findings themselves are the labelled ones.
    """
    source = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    work_root(documents.sparkSession)
    # Texts are scanned once; the forest learns and judges from what was found.
    findings = find_candidates(source).checkpoint()
    if labelled is None:
        labelled = findings.withColumn("label", label_clear_cases(findings))
    return judge_findings(findings, labelled)


def mask_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents with every secret in `text` replaced by a mask; all rows stay."""
    found = scan_secrets(documents, labelled).where("is_secret").groupBy("key").agg(F.collect_set("value").alias("secrets"))
    found = found.withColumnRenamed("key", "secret_key").checkpoint()
    # Longer secrets go first, as one may contain another.
    longest = F.array_sort("secrets", lambda a, b: F.length(b) - F.length(a))
    exact = lambda x: F.concat(F.lit("\\Q"), F.replace(x, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    alone = lambda x: F.concat(F.lit("(?<![A-Za-z0-9])"), exact(x), F.lit("(?![A-Za-z0-9])"))
    text = F.col("row.text")
    masked = F.aggregate(
        longest, text,
        lambda text, x: F.when(F.length(x) >= LONG_SECRET, F.replace(text, x, F.lit(MASK))).otherwise(F.regexp_replace(text, alone(x), F.lit(MASK))),
    )
    # The columns stay together, so that none can clash with those of the findings.
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("secret_key"))
    joined = rows.join(small_side(found, 500_000), "secret_key", "left")
    clean = F.when(F.col("secrets").isNull(), text).otherwise(masked)
    return joined.select(*[clean.alias(x) if x == "text" else F.col("row").getField(x).alias(x) for x in documents.columns])


def secrets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and score of every finding in the documents of the folder."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")

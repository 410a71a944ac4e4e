"""Secret scan with a random forest that removes false positives.

Long runs of letters, digits and base64 characters are candidates. So is whatever is
assigned to a credential word or stands as a password in a URL, at any length. Most are harmless:
hashes of files, identifiers, long words. A random forest tells them apart by length,
transitions between character classes, how much of the string dictionary words cover,
the path it comes from and the words next to it. It is trained on labelled findings.

Everything is DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 16
CANDIDATE = r"[A-Za-z0-9+/_\-]{%d,}" % MIN_LENGTH
_CREDENTIAL = "(?:key|token|secret|passw|pwd|credential|auth|bearer)"
#: A value assigned to a credential word in the same word (``password="x"``), the end of the words before an assigned
#: value (``password =``), such a value, and the password in a URL.
ASSIGNED = r"(?i)%s[\w\-\"'\]]*[:=]+>?[\"'`]*([^\"'`,;]+)" % _CREDENTIAL
ASSIGNMENT = r"(?i)%s\S*\s*[:=]+>?$" % _CREDENTIAL
VALUE = "^[\"'`(]*([^\"'`,;]+)"
URL_PASSWORD = r"://[^/:@]*:([^/@]+)@"
#: Words that make up identifiers, paths and placeholders.
DICTIONARY = ("access", "account", "admin", "api", "client", "config", "data", "default", "demo", "dummy", "example", "file", "http", "image",
              "index", "key", "local", "name", "page", "pass", "password", "path", "placeholder", "sample", "secret", "server", "service",
              "src", "test", "time", "token", "user", "value", "version", "word", "your")
#: Words before a string that announce a credential, and ones that announce a harmless string.
CREDENTIAL_WORDS = "(?i)" + _CREDENTIAL
HARMLESS_WORDS = "(?i)(sha|md5|hash|checksum|digest|commit|revision|uuid|etag|id\\b|file|path|url)"
TEST_PATHS = "(?i)(test|example|sample|mock|fixture|doc)"
#: Labelled findings that the fit uses at most.
MAX_LABELLED = 50_000
FEATURES = ("length", "transitions", "digits", "capitals", "hex_only", "dictionary", "credential_before", "harmless_before", "assigned", "quoted", "in_url", "path_is_test")


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, path, before, found, after`` for each candidate word of every text:
    the string, the word it stands in with the two words before it, and the next word."""
    words = docs.select("doc_id", F.col(path).cast("string").alias("path"), F.split("text", r"[ \t\n\x0B\f\r]+").alias("words"))
    ahead = lambda i: F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1))

    def is_candidate(i: Column) -> Column:
        word, previous = F.get("words", i), F.get("words", i - 1)
        return (((F.length(word) >= MIN_LENGTH) & word.rlike(CANDIDATE))
                | ((word.contains("=") | word.contains(":")) & (word.rlike(ASSIGNED) | word.rlike(URL_PASSWORD)))
                | (previous.rlike("[:=]>?$") & ahead(i).rlike(ASSIGNMENT)))

    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), is_candidate)
    spots = words.filter("words is not null").select("doc_id", "path", F.explode(F.transform(at, lambda i: F.struct(
        ahead(i).alias("ahead"), F.get("words", i).alias("word"),
        F.coalesce(F.get("words", i + 1), F.lit("")).alias("after")))).alias("spot")).select("doc_id", "path", "spot.*")
    of_word = lambda pattern, group: F.regexp_extract_all("word", F.lit(pattern), F.lit(group))
    after_assignment = F.when(F.col("ahead").rlike(ASSIGNMENT), F.array(F.regexp_extract("word", VALUE, 1))).otherwise(F.array())
    in_url = of_word(URL_PASSWORD, 1)
    values = F.when(F.size(in_url) > 0, in_url).otherwise(F.concat(of_word(ASSIGNED, 1), after_assignment))
    spots = spots.withColumn("values", F.filter(values, lambda value: value != ""))
    # A long run within an assigned value is part of that value.
    runs = F.filter(of_word(CANDIDATE, 0), lambda run: ~F.exists("values", lambda value: value.contains(run)))
    strings = spots.select("*", F.explode(F.array_distinct(F.concat("values", runs))).alias("found"))
    return strings.select("doc_id", "path", F.concat_ws(" ", "ahead", F.expr("left(word, instr(word, found) - 1)")).alias("before"), "found", "after")


def _features(findings: DataFrame) -> DataFrame:
    found, before = F.col("found"), F.coalesce("before", F.lit(""))
    length = F.greatest(F.length(found), F.lit(1))
    share = lambda pattern: F.regexp_count(found, F.lit(pattern)) / length
    values: dict[str, Column] = {
        "length": length,
        "transitions": share(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Za-z]|(?<=[0-9])[^0-9]|(?<=[^A-Za-z0-9])[A-Za-z0-9]"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "hex_only": found.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(found), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / length,
        "credential_before": before.rlike(CREDENTIAL_WORDS),
        "harmless_before": before.rlike(HARMLESS_WORDS),
        "assigned": before.rlike("[=:]\\W*$"),
        "quoted": before.rlike("[\"'`]$"),
        "in_url": before.rlike("://[^/]*:$"),
        "path_is_test": F.coalesce(F.col("path").rlike(TEST_PATHS), F.lit(False)),
    }
    return findings.withColumn("features", F.struct(*(values[name].cast("double").alias(name) for name in FEATURES))).select("*", "features.*").drop("features")


def train(findings: DataFrame, max_labelled: int = MAX_LABELLED, trees: int = 40, depth: int = 8) -> PipelineModel:
    """Fit on labelled findings: path, before, found, after and the boolean is_secret.
    At most ``max_labelled`` of them, drawn by hash, are used."""
    sample = findings.filter("found is not null and is_secret is not null").orderBy(F.xxhash64("found", "before")).limit(max_labelled)
    rows = _features(sample).select(*FEATURES, F.col("is_secret").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featuresCol="vector")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="vector"), forest]).fit(rows)


def scan(docs: DataFrame, model: PipelineModel, path: str = "source", min_probability: float = 0.5) -> DataFrame:
    """``doc_id, found, before, probability`` for each candidate that the forest takes
    for a secret.

    Null and empty texts have no candidates; a null path is no test path; repeated
    rows give their findings each; an empty table gives an empty result; other columns
    are ignored."""
    judged = model.transform(_features(candidates(docs, path)))
    judged = judged.select("doc_id", "found", "before", F.get(vector_to_array("probability"), F.lit(1)).alias("probability"))
    return judged.filter(F.col("probability") >= min_probability)

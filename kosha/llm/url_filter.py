"""URL filter: listed hosts and paths first, gradient-boosted trees for the rest.

The trees see only the URL: lengths, depth, shares of digits, entropy, numbers
of parameters, and how often its suffixes are blocked among labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.common import BROADCAST_ROWS, ascii_lower
from kosha.session import materialize

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]
#: Parts of the labelled URLs; what the trees learn from one part has its suffixes counted over the others, without its own labels.
FOLDS = 5
#: Labelled URLs the trees are fitted on, at most, chosen by hash.
FIT_URLS = 20_000
TREES, DEPTH = 10, 4
FEATURES = ["length", "host_length", "path_length", "host_depth", "path_depth", "digits", "hyphens", "entropy", "parameters",
            "longest_part", "suffix_1", "suffix_2"]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's path, as ``(rule, verdict)``."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical(urls: DataFrame) -> DataFrame:
    """Add the features of a URL's text to ``url``, ``host`` and ``path``; the suffixes still have to be looked up."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")

    def number(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    length = F.greatest(F.char_length(url), F.lit(1)).cast("double")
    letters = F.split(url, "")
    shares = F.transform(F.array_distinct(letters), lambda c: (length - F.char_length(F.replace(url, c))) / length)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    labels = F.split(host, r"\.")
    return urls.withColumns({
        "length": length, "host_length": F.char_length(host).cast("double"), "path_length": F.char_length(path).cast("double"),
        "host_depth": number(host, r"\."), "path_depth": number(path, "/"), "digits": number(url, "[0-9]") / length,
        "hyphens": number(host, "-"), "entropy": entropy, "parameters": number(url, r"[?&][^=&#]*="),
        "longest_part": F.array_max(F.transform(labels, lambda x: F.char_length(x))).cast("double"),
        "ending_1": F.element_at(labels, -1), "ending_2": F.array_join(F.slice(F.reverse(labels), 1, 2), ".")})


def judge_urls(urls: DataFrame, labelled: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``id, host, path, blocked`` for every URL, by trees fitted on ``labelled(url, blocked)``.

    NULL URLs and those without ``://`` have an empty host and path and are
    judged like any other.  Labels that are all alike, or none at all, leave
    nothing to learn: every URL then gets that label, or is allowed.  Repeated
    rows are judged each; other columns are ignored.
    """
    def parsed(df: DataFrame) -> DataFrame:
        return lexical(df.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}))

    known = labelled.where(F.col("blocked").isNotNull()).select("url", F.col("blocked").cast("double").alias("label"))
    sample = parsed(known.orderBy(F.xxhash64("url"), "url").limit(FIT_URLS))
    judged = parsed(urls.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")))
    classes = [r[0] for r in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        return judged.select("id", "host", "path", F.lit(classes == [1.0]).alias("blocked"))

    share = known.agg(F.avg("label")).first()[0]
    fold = F.pmod(F.xxhash64("url"), F.lit(FOLDS)).cast("int")

    def smoothed(blocked: Column, labelled: Column) -> Column:
        return (blocked + 5 * share) / (labelled + 5)

    for n in (1, 2):  # smoothed share of blocked URLs among all labelled ones, and among those outside each fold
        outside = [smoothed(F.sum(F.when(fold != k, F.col("label")).otherwise(0.0)), F.count_if(fold != k)) for k in range(FOLDS)]
        seen = materialize(parsed(known).groupBy(f"ending_{n}").agg(
            smoothed(F.sum("label"), F.count(F.lit(1))).alias(f"suffix_{n}"), F.array(*outside).alias("outside")), "suffixes")
        seen = F.broadcast(seen) if seen.count() <= BROADCAST_ROWS else seen.hint("merge")
        sample = sample.join(seen, f"ending_{n}").withColumn(f"suffix_{n}", F.get("outside", fold)).drop("outside")
        judged = judged.join(seen.drop("outside"), f"ending_{n}", "left").fillna(share, [f"suffix_{n}"])
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(vector.transform(sample).select("features", "label"))
    return trees.transform(vector.transform(judged)).select("id", "host", "path", (F.col("prediction") == 1).alias("blocked"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's URL: by the longest fitting rule, else by trees that learnt from the ruled URLs."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    ruled = pages.select("url", matching_rule(host_of(F.col("url")), path_of(F.col("url")), RULES)["verdict"].alias("verdict"))
    found = judge_urls(pages, ruled.select("url", (F.col("verdict") == "block").alias("blocked")))
    rule = matching_rule(F.col("host"), F.col("path"), RULES)
    return found.select(F.col("id").alias("page_id"), "host", "path", rule["rule"].alias("rule"),
                        F.coalesce(rule["verdict"], F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))

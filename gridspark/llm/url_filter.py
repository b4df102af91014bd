"""URL filters: rules for hosts and paths, and gradient-boosted trees for what no rule decides.

The trees judge a URL by its form alone: length, depth, digits, entropy, parameters, and how often labelled
URLs of the same host suffix are blocked. All of it is built-in DataFrame functions and Spark's own trees.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.common import materialise

LABELLED = 50_000  # labelled URLs that the trees are fitted on, about and at most
SUFFIXES = 1_000  # most frequent host suffixes with a statistic of their own; others share one value
ROUNDS, DEPTH = 20, 4
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["length", "host_length", "host_parts", "hyphens", "depth", "digit_ratio", "entropy", "parameters", "suffix_share", "suffix_blocked"]


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with its subdomains, where the path starts like this one."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        own = (F.col("host") == self.host) | F.endswith("host", F.lit(f".{self.host}"))
        return own & F.startswith("path", F.lit(self.path))


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path; both are empty where the URL is null or has no ://."""
    host, path = (F.coalesce(F.regexp_extract(url, PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def apply_rules(urls: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds host, path, rule and ruled (its verdict). The longest rule that fits wins, of equally long ones that
    with the longer host; without any, rule and ruled are null."""
    host, path = split_url("url")
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    first = lambda value: F.coalesce(*(F.when(r.fits(), F.lit(value(r))) for r in longest), F.lit(None).cast("string"))
    return urls.withColumns({"host": host, "path": path}).withColumns(
        {"rule": first(lambda r: r.host + r.path), "ruled": first(lambda r: r.verdict)})


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def url_form(url: str = "url") -> dict[str, Column]:
    """Lexical features of a URL; a null one counts as empty."""
    host, path = split_url(url)
    text = F.lower(F.coalesce(F.col(url), F.lit("")))
    length = F.length(text).cast("double")
    size = F.greatest(length, F.lit(1.0))
    counts = [_count(text, c) for c in ascii_lowercase + digits]
    counts.append(F.length(F.translate(text, ascii_lowercase + digits, "")))
    used = reduce(Column.__add__, (F.when(n > 0, -n / size * F.log2(n / size)).otherwise(0.0) for n in counts))
    return {
        "length": length, "host_length": F.length(host).cast("double"), "host_parts": _count(host, ".") + 1.0, "hyphens": _count(host, "-") + 0.0,
        "depth": _count(path, "/") + 0.0, "digit_ratio": _count(text, digits) / size, "entropy": used, "parameters": _count(text, "=") + 0.0,
        "suffix": F.substring_index(host, ".", -1),
    }


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees with the statistics of host suffixes, or the share of blocked URLs alone."""

    share: float
    suffixes: DataFrame | None = None
    trees: GBTClassificationModel | None = None

    def features(self, urls: DataFrame) -> DataFrame:
        """Adds a column `features`, a vector of FEATURES, and keeps all columns in `row`."""
        form = urls.select(F.struct("*").alias("row")).withColumns(url_form("row.url")).join(F.broadcast(self.suffixes), "suffix", "left")
        form = form.fillna({"suffix_share": 0.0, "suffix_blocked": self.share})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(form).select("row", "features")

    def score(self, urls: DataFrame) -> DataFrame:
        """row (all columns of the URL) and blocked, from 0 to 1: how surely the URL is one to block."""
        if self.trees is None:
            return urls.select(F.struct("*").alias("row"), F.lit(self.share).alias("blocked"))
        return self.trees.transform(self.features(urls)).select("row", vector_to_array("probability")[1].alias("blocked"))


def fit_urls(labelled: DataFrame, seed: int = 17) -> UrlModel:
    """Trees learned from the columns url and block (0 or 1).

    Equal URLs count once, blocked if most of them are. Suffix statistics come from all labelled URLs, the trees from
    at most about LABELLED of them, chosen by hash. Where all labels are equal, or there are none, the share
    of blocked URLs is the score (0 without labels).
    """
    known = materialise(labelled.where("url IS NOT NULL AND block IS NOT NULL").groupBy("url").agg(F.round(F.avg("block")).alias("block")))
    count, blocked = known.agg(F.count("*"), F.coalesce(F.sum("block"), F.lit(0.0))).first()
    share = blocked / count if count else 0.0
    if share in (0.0, 1.0):
        return UrlModel(share)
    suffixes = materialise(
        known.groupBy(url_form()["suffix"].alias("suffix")).agg(F.count("*").alias("n"), F.sum("block").alias("blocked"))
        .orderBy(F.desc("n"), "suffix").limit(SUFFIXES)
        .select("suffix", (F.col("n") / count).alias("suffix_share"), ((F.col("blocked") + share * 10) / (F.col("n") + 10)).alias("suffix_blocked")))
    some = known.where(F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(-(-count // LABELLED))) == 0)
    rows = materialise(UrlModel(share, suffixes).features(some).select("features", "row.block"))
    if rows.select("block").distinct().count() < 2:
        return UrlModel(share)
    trees = GBTClassifier(featuresCol="features", labelCol="block", maxIter=ROUNDS, maxDepth=DEPTH, seed=seed)
    return UrlModel(share, suffixes, trees.fit(rows))


def filter_urls(urls: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """row (all columns), host, path, rule, blocked (the trees' score) and verdict, allow or block.

    Rules decide where one fits, the trees that learn from `labelled` (url, block) elsewhere. Null URLs and those without
    :// have an empty host and path and are judged by the trees. Repeated rows get equal verdicts.
    """
    ruled = apply_rules(urls.select(F.struct("*").alias("row"), "url"), rules)
    verdict = F.coalesce("row.ruled", F.when(F.col("blocked") >= 0.5, "block").otherwise("allow"))
    return fit_urls(labelled).score(ruled).select("row.row", "row.host", "row.path", "row.rule", "blocked", verdict.alias("verdict"))

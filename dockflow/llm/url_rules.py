"""URL filtering by listed rules and by token combinations mined from labels.

URLs become small sets of tokens: scheme, host, its parent domains, path
segments with digits masked, query parameter names. Frequent-pattern growth
finds the combinations that go along with bad pages often and reliably enough.
The surviving rules are indexed by their rarest token, so a URL meets only rules
with which it has that token in common.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.sizes import small_or_shuffled
from dockflow.session import materialise

BAD = "bad"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What stands between the host and ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL, each led by its kind; empty for null or without a host."""
    host, path = url_host(url), url_path(url)
    labels = F.split(host, r"\.")
    parents = F.transform(labels, lambda _, i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    segments = F.filter(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), lambda s: s != "")
    names = F.regexp_extract_all(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit(r"(?:^|&)([^=&]+)"), 1)
    tokens = F.concat(
        F.array(F.concat(F.lit("scheme:"), F.regexp_extract(url, r"(?s)^(.*?)://", 1))),
        parents,
        F.transform(segments, lambda s: F.concat(F.lit("path:"), s)),
        F.transform(names, lambda n: F.concat(F.lit("parameter:"), n)),
    )
    return F.array_distinct(F.when(host != "", tokens).otherwise(F.array().cast("array<string>")))


def mine_rules(
    labelled: DataFrame,
    url_col: str = "url",
    bad_col: str = "bad",
    min_support: float = 0.001,
    min_pages: int = 20,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Token combinations whose pages are bad with at least ``min_confidence``.

    ``labelled`` has a URL and whether it is bad; rows with a null in either are
    left out. A combination must cover the share ``min_support`` of the labelled
    pages and ``min_pages`` bad ones, so that a few chance hits make no rule.
    Returns ``tokens``, ``confidence``, ``support`` and ``rarest``, the token to
    look a rule up by. Without labels there are no rules.

    Tokens that stand on exactly the same pages, as the segments of a shared path
    do, are mined as one and come back together: their combinations with each other
    say nothing new, and their number doubles with each token.
    """
    pages = labelled.where(F.col(url_col).isNotNull() & F.col(bad_col).isNotNull()).select(
        url_tokens(F.col(url_col)).alias("tokens"), F.col(bad_col).cast("boolean").alias("bad")
    )
    pages = materialise(pages.where(F.size("tokens") > 0), "url-tokens")
    # The sum of the hashes of its pages' token sets tells which pages a token stands on.
    on_pages = F.sum(F.xxhash64("tokens", "bad").cast("decimal(38,0)")).alias("on_pages")
    counts = pages.select("tokens", "bad", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("pages"), on_pages)
    together = counts.groupBy("pages", "on_pages").agg(F.sort_array(F.collect_set("token")).alias("together"))
    together = materialise(together.select(F.col("together")[0].alias("first"), "together", "pages"), "url-token-groups")
    firsts = together.select(F.explode("together").alias("token"), "first")
    numbered = pages.withColumn("page", F.monotonically_increasing_id())
    baskets = (
        numbered.select("page", "bad", F.explode("tokens").alias("token")).join(firsts, "token")
        .groupBy("page").agg(F.collect_set("first").alias("items"), F.max("bad").alias("bad"))
        .select(F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items"))
    )
    n = pages.count()
    schema = "tokens array<string>, confidence double, support double, rarest string"
    if not n or min_pages > n:
        return labelled.sparkSession.createDataFrame([], schema)
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, min_pages / n), minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == BAD).select(
        F.col("antecedent").alias("tokens"), "confidence", "support"
    )
    whole = (
        rules.select("tokens", "confidence", "support", F.explode("tokens").alias("first")).join(together, "first")
        .groupBy("tokens", "confidence", "support")
        .agg(F.sort_array(F.flatten(F.collect_list("together"))).alias("all"), F.min(F.struct("pages", "first"))["first"].alias("rarest"))
    )
    return materialise(whole.select(F.col("all").alias("tokens"), "confidence", "support", "rarest"), "url-rules")


def judge_urls(
    pages: DataFrame, mined: DataFrame, listed: list[tuple[str, str, str]], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages``.

    ``listed`` holds (host, path, verdict). A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest that fits
    decides and stands in ``rule``. Other URLs are blocked if they have all
    tokens of a ``mined`` rule, else allowed, as are null URLs and text without
    a host. Rows and other columns stay; earlier columns of these names go.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    spare = max(pages.columns, key=len) + "_"  # longer than every other name
    is_blocked = spare + "_"
    tokens = F.array_sort(url_tokens(F.col(url_col)))
    seen = pages.select(tokens.alias("seen")).where(F.size("seen") > 0).distinct()
    blocked = (
        seen.select("seen", F.explode("seen").alias("rarest")).join(mined.select("tokens", "rarest"), "rarest")
        .where(F.size(F.array_except("tokens", "seen")) == 0)
        .select(F.col("seen").alias(spare)).distinct().withColumn(is_blocked, F.lit(True))
    )
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    rule = verdict = F.lit(None).cast("string")
    for name, start, decision in sorted(listed, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    judged = pages.select(*own, host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("verdict"), tokens.alias(spare))
    return judged.join(small_or_shuffled(blocked, "blocked-urls", 200_000), spare, "left").select(
        *own, "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col(is_blocked), "block").otherwise("allow")).alias("verdict"),
    )

"""URL filtering by listed rules, and by token combinations learned from them.

Listed rules judge the URLs they fit.  For the rest, FP-growth mines which combinations of URL
tokens go with which verdict among the judged URLs.  Combinations with enough support and
confidence become rules of their own.  An inverted index lists each under its rarest token, so a
URL is compared only with rules that share a telling token with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.text import ascii_lower
from layerhouse.session import materialize

#: Learned rules are broadcast up to this number, and joined by a shuffle beyond it.
BROADCAST_RULES = 10_000
_AFTER_SCHEME = r"(?s)^.*?://"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME + "([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME + "[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.text))
    ]
    return F.coalesce(*fitting)


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: host labels, path segments and parameter names, each with its place."""
    parameters = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    placed = [
        F.transform(F.filter(tokens, lambda t: t != ""), lambda t, p=place: F.concat(F.lit(p), t))
        for place, tokens in (("host ", F.split(host, r"\.")), ("path ", F.split(path, "/")), ("parameter ", parameters))
    ]
    return F.coalesce(F.array_distinct(F.concat(*placed)), F.array().cast("array<string>"))


def learn_rules(judged: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that predict a verdict, from ``tokens`` and ``verdict``.

    Returns ``tokens``, ``verdict``, ``confidence`` and ``support``.  A combination is dropped if it holds a
    single token that predicts its verdict at least as surely.
    """
    labelled = judged.select(F.array_append("tokens", F.concat(F.lit("verdict "), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(labelled)
    rules = materialize(
        model.associationRules.where("consequent[0] like 'verdict %'").select(
            F.array_sort("antecedent").alias("tokens"),
            F.expr("substring(consequent[0], 9)").alias("verdict"),
            "confidence",
            "support",
        )
    )
    single = rules.where("size(tokens) = 1").select(
        F.col("tokens")[0].alias("token"), "verdict", F.col("confidence").alias("surely")
    )
    weaker = F.expr("size(tokens) > 1 and array_contains(tokens, token) and surely >= confidence")
    longer = rules.alias("r").join(single.alias("s"), (F.col("r.verdict") == F.col("s.verdict")) & weaker, "left_anti")
    return materialize(longer)


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest learned rule's ``verdict`` for each ``_row`` of ``urls`` (columns ``_row`` and ``tokens``) that has one."""
    frequency = urls.select(F.explode("tokens").alias("token")).groupBy("token").count()
    parts = rules.select("tokens", "verdict", "confidence", "support", F.explode("tokens").alias("token"))
    index = (
        parts.join(frequency, "token")
        .groupBy("tokens", "verdict", "confidence", "support")
        .agg(F.min_by("token", F.struct("count", "token")).alias("token"))
        .withColumnRenamed("tokens", "needed")
    )
    if rules.count() <= BROADCAST_RULES:
        index = F.broadcast(index)
    hits = urls.select("_row", "tokens", F.explode("tokens").alias("token")).join(index, "token")
    surest = F.max(F.struct("confidence", F.size("needed"), "support", "verdict"))
    return (
        hits.where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("_row")
        .agg(surest.alias("best"))
        .select("_row", F.col("best.verdict").alias("learned"))
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = "allow",
    min_support: float = 0.01,
    min_confidence: float = 0.8,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """A verdict for every URL: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the listed rule that decided, or NULL where the learned ones or ``default`` did.  A NULL
    URL, and one without ``://``, has an empty host and path and gets the default unless its
    parameters match a learned rule.  Ids may be NULL or repeat; other columns are
    ignored; an empty table gives an empty result.
    """
    url = F.col(url_column)
    parsed = pages.select(
        F.col(id_column).alias("page_id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path")
    )
    parsed = materialize(
        parsed.select(
            "page_id", "host", "path",
            url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"),
            listed_rule(F.col("host"), F.col("path"), rules).alias("listed"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    judged = parsed.where("listed is not null").select("tokens", "listed.verdict")
    open_urls = parsed.where("listed is null").select("_row", "tokens")
    result = parsed
    if judged.isEmpty():
        result = result.withColumn("learned", F.lit(None).cast("string"))
    else:
        learned = apply_rules(open_urls, learn_rules(judged, min_support, min_confidence))
        result = result.join(learned, "_row", "left")
    return result.select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "learned", F.lit(default)).alias("verdict"),
    )

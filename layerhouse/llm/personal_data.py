"""Personal data in texts: broad generators, boosted trees, and a calibrated threshold.

Generators propose candidate spans, which may overlap.  The strict ones (e-mail and IP addresses,
card and phone numbers) have a check of their own, and what passes always counts.  The broad
ones (any number of seven or more digits, any written-out mailbox) find far too much; gradient-boosted trees
score their candidates by format and surroundings.  They learn from checked e-mail addresses and phone
numbers, rewritten into forms that the strict generators miss (``ann (at) host (dot) org``, no plus),
and from candidates that have none of these forms, which are most likely harmless.  Candidates of these
forms teach nothing, as they may be personal data.  The trees are fitted on a bounded sample of different
examples; the score from which candidates are taken is set on all of them, so that the wanted share is right.

All steps are column expressions and Spark ML.  Texts are not shuffled: after the
generators only candidates with a few characters around them go on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from layerhouse.session import materialize

#: Most examples that the trees are fitted on, half of them personal data.
SAMPLE_CANDIDATES = 20_000
PRECISION = 0.95

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
# Each pattern finds what its plain form finds, without trying again inside a run of characters
# that has failed as a whole, so the time stays in proportion to the text.
_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"[(+]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "mailbox": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++\x20?(?:@|[(\[]at[)\]])\x20?{_LABEL}++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?{_LABEL}++)++",
}
CHECKED_KINDS = ("email", "ip", "card", "phone")
_ANY = r"[0-9@]|[(\[]at[)\]]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Checked spans in forms that only the broad patterns find, by checked and broad kind.
_REWRITTEN = {
    ("email", "mailbox"): (
        "concat(substring_index(value, '@', 1), ' (at) ', replace(substring_index(value, '@', -1), '.', ' (dot) '))",
        "replace(value, '@', ' @ ')",
    ),
    ("phone", "number"): (
        "substring(value, 2)",
        r"regexp_replace(value, r'^\+(?:[0-9]{1,3}(?:[\x20.-]+|(?=\()))?', '')",
    ),
}
# Whether a broad candidate has such a form: any mailbox, or a number as long as a phone number that stands alone.
_HAS_FORM = (
    "kind = 'mailbox' or length(digits) between 9 and 15"
    " and not before rlike '[A-Za-z0-9]$' and not after rlike '^[A-Za-z0-9]'"
)
_FEATURES = (
    "cast(kind = 'mailbox' as int)", "length(value)", "length(digits)", "length(value) - length(digits)", "cast(luhn_check(digits) as int)",
    "length(value) - length(replace(value, '.', ''))", "length(value) - length(replace(value, '-', ''))",
    "length(value) - length(replace(value, ' ', ''))", "cast(contains(value, '(') as int)",
    "cast(startswith(value, '+') as int)", "cast(contains(value, '@') as int)",
    "length(regexp_extract(value, '^[^0-9]*([0-9]+)', 1))", "coalesce(try_cast(left(digits, 1) as int), -1)",
    "cast(before rlike '[A-Za-z0-9]$' as int)", "cast(before rlike '[=:\"#/]\\\\s*$' as int)",
    "cast(after rlike '^[A-Za-z0-9]' as int)", "cast(after rlike '^\\\\s' as int)",
)  # fmt: off


def _matches(kind: str) -> Column:
    """The matches of one generator, with the text between them."""
    gaps, values = F.col(f"{kind}_gaps"), F.col(f"{kind}_values")
    return F.transform(
        values,
        lambda value, at: F.struct(
            F.lit(kind).alias("kind"),
            at.alias("at"),
            F.length(F.get(gaps, at)).alias("gap"),
            value.alias("value"),
            F.right(F.get(gaps, at), F.lit(12)).alias("before"),
            F.left(F.get(gaps, at + 1), F.lit(4)).alias("after"),
        ),
    )


def candidate_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All candidates with ``kind``, ``start`` and ``end`` in characters, ``value``, its surroundings and ``valid``.

    ``valid`` is NULL for broad kinds.  A row without candidates gives one row with a NULL kind.
    ``_row`` tells the rows of ``docs`` apart.
    """
    text = F.col(text_column)
    likely = text.rlike(_ANY)
    parts = [
        column
        for kind, pattern in _PATTERNS.items()
        for column in (
            F.when(likely, F.split(text, pattern, -1)).alias(f"{kind}_gaps"),
            F.when(likely, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias(f"{kind}_values"),
        )
    ]
    rows = docs.select(F.col(id_column).alias("doc_id"), F.monotonically_increasing_id().alias("_row"), *parts)
    found = rows.select("doc_id", "_row", F.explode_outer(F.concat(*map(_matches, _PATTERNS))).alias("m"))
    until = "sum(gap + length(value)) over (partition by _row, kind order by at)"
    spans = materialize(found.select("doc_id", "_row", "m.*")).withColumn("end", F.expr(until))
    digits = F.regexp_replace("value", "[^0-9]", "")
    return spans.select(
        "doc_id", "_row", "kind", "value", "before", "after",
        (F.col("end") - F.length("value")).alias("start"), "end", digits.alias("digits"),
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.col("value").rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(F.col("kind") == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
        .alias("valid"),
    )


def _with_overlap(spans: DataFrame) -> DataFrame:
    """Adds ``covered``: whether a valid span of the same row shares text with this one."""
    near = "over (partition by _row order by start range between"
    return spans.withColumn(
        "covered",
        F.expr(
            f"coalesce(max(if(valid, end, null)) {near} unbounded preceding and current row) > start, false)"
            f" or coalesce(min(if(valid, start, null)) {near} current row and unbounded following) < end, false)"
        ),
    )


def _rewritten(candidates: DataFrame) -> DataFrame:
    """The checked e-mail addresses and phone numbers as broad candidates, once per form of ``_REWRITTEN``."""
    forms = [
        candidates.where(F.col("valid") & (F.col("kind") == checked))
        .select(F.lit(broad).alias("kind"), F.explode(F.array(*map(F.expr, values))).alias("value"), "before", "after")
        .where(F.col("value").rlike(f"^(?:{_PATTERNS[broad]})$"))
        for (checked, broad), values in _REWRITTEN.items()
    ]
    return reduce(DataFrame.unionAll, forms).withColumn("digits", F.regexp_replace("value", "[^0-9]", ""))


def _with_features(spans: DataFrame) -> DataFrame:
    columns = [f"f{i}" for i in range(len(_FEATURES))]
    numbers = spans.select("*", *[F.expr(f"double({f})").alias(c) for f, c in zip(_FEATURES, columns, strict=True)])
    return VectorAssembler(inputCols=columns, outputCol="features").transform(numbers)


def _select_broad(candidates: DataFrame, sample: int, precision: float) -> DataFrame:
    """The broad candidates that the trees take for personal data and no valid span covers."""
    open_ = candidates.where("valid is null and kind is not null and not covered").withColumn("has_form", F.expr(_HAS_FORM))
    made = _rewritten(candidates)
    harmless = open_.where("not has_form").select(made.columns)
    examples = made.withColumn("label", F.lit(1.0)).unionAll(harmless.withColumn("label", F.lit(0.0)))
    # Copies count once here: one number in a text that many documents share must not fill the sample.
    different = examples.withColumn("order", F.xxhash64("kind", "value", "before", "after")).dropDuplicates(["label", "order"])
    halves = [different.where(F.col("label") == label).orderBy("order").limit(max(1, sample // 2)) for label in (0, 1)]
    training = materialize(_with_features(halves[0].unionAll(halves[1])).select("features", "label"))
    labels = {row.label for row in training.select("label").distinct().collect()}
    if len(labels) < 2:
        return candidates.limit(0)
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(training)
    score = vector_to_array("probability")[1]
    # One row per hundredth of the score, over every example and every candidate that can be added.
    judged = made.withColumn("role", F.lit("made")).unionAll(
        open_.select(*made.columns, F.when(F.col("has_form"), "unknown").otherwise("harmless").alias("role"))
    )
    bins = model.transform(_with_features(judged)).groupBy(F.floor(score * 100).alias("bin"))
    counts = bins.agg(*[F.count_if(F.col("role") == role).alias(role) for role in ("made", "unknown", "harmless")])
    threshold = _threshold(counts.orderBy(F.desc("bin")).collect(), precision)
    if threshold is None:
        return candidates.limit(0)
    return model.transform(_with_features(open_)).where(F.floor(score * 100) >= threshold).select(candidates.columns)


def _threshold(bins: list[Row], precision: float) -> int | None:
    """The lowest of ``bins`` (highest score first) from which on the share ``precision`` is right, or None.

    Candidates of unknown truth count as right only up to the number of rewritten spans with such scores,
    so many of them with low scores do not make up for harmless ones.
    """
    made = unknown = harmless = 0
    threshold = None
    for row in bins:
        made, unknown, harmless = made + row.made, unknown + row.unknown, harmless + row.harmless
        right = min(made, unknown)
        if right and right >= precision * (right + harmless):
            threshold = row.bin
    return threshold


def find_personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample: int = SAMPLE_CANDIDATES,
    precision: float = PRECISION,
) -> DataFrame:
    """Personal data in every whole text: one row per input row.

    Returns ``doc_id``, counts of the four checked kinds, ``spans`` (``kind:start:end`` in characters, end
    exclusive, by start) and ``base_sha256`` (digest of the checked kinds' spans).  Of each kind the
    leftmost match is taken first, and the search goes on behind it.  NULL and empty texts have no spans.
    Ids may be NULL or repeat; other columns are ignored.  Without any
    checked e-mail address or phone number, or without any harmless candidate, there is nothing to learn from, and
    no broad candidate is added.
    """
    candidates = materialize(_with_overlap(candidate_spans(docs, id_column, text_column)))
    added = _select_broad(candidates, sample, precision)
    kept = candidates.where("valid").unionByName(added)
    rows = candidates.groupBy("_row").agg(F.first("doc_id").alias("doc_id"))
    place = F.array_position(F.array(*map(F.lit, _PATTERNS)), F.col("kind"))
    span = F.struct("start", place.alias("place"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    checked = F.col("kind").isin(*CHECKED_KINDS)
    found = kept.groupBy("_row").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in CHECKED_KINDS],
        F.sort_array(F.collect_list(F.when(checked, span))).alias("base"),
        F.sort_array(F.collect_list(span)).alias("all"),
    )
    joined = rows.join(found, "_row", "left")
    base = F.coalesce(F.array_join("base.span", ","), F.lit(""))
    return joined.select(
        "doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in CHECKED_KINDS],
        F.sha2(base, 256).alias("base_sha256"),
        F.coalesce(F.array_join("all.span", ","), F.lit("")).alias("spans"),
    )

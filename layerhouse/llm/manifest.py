"""Merkle manifest of a table: one digest for all rows, and for each row a proof that leads up to it.

Rows are the leaves, one tree per group of rows and one tree over the groups' roots.  Three neighbours have one
parent, whose digest covers theirs.  Built nodes are stored as rows that name their parent; to keep the steps
few, a row is a page: a node with all nodes up to four levels below it.  To check rows that may have
been changed, a recursive query climbs from every leaf to the root, page by page: it appends the siblings to the
proof and folds the digest seen so far with them.

Near the root all leaves meet in a few pages.  A page is therefore stored once per block of leaves below it, and
a leaf asks for the copy of its own block, so no key of a join has more than ``BLOCK`` leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.operators.keys import add_surrogate_key
from layerhouse.session import materialize

CHILDREN = 3
#: Levels of digests in a page, and nodes on its lowest level.
LEVELS = 4
PAGE = CHILDREN**LEVELS
BLOCK = 4096
#: A page's name is its place on its level times this, plus the level; the upper tree's levels start at half of it.
_HEIGHTS = 64
_PAGES = "page long, parent long, slot int, levels array<binary>, subroot binary, block long"
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
#: One page up from every leaf that has a parent.  A level is one string of 32-byte digests.
_CLIMB = """
WITH RECURSIVE climb (position, page, slot, digest, siblings, subroot, step) AS (
    SELECT position, page, slot, claimed, CAST(NULL AS BINARY), subroot, 0 FROM {leaves}
    UNION ALL
    SELECT position, parent, parent_slot, up.digest, up.siblings, page_subroot, step + 1
    FROM (
        SELECT
            c.position,
            c.step,
            p.parent,
            p.slot AS parent_slot,
            p.subroot AS page_subroot,
            aggregate(
                p.levels,
                named_struct('digest', c.digest, 'slot', c.slot, 'siblings', X''),
                (below, level) -> named_struct(
                    'digest',
                    unhex(sha2(lower(hex(concat(
                        substring(level, 96 * (below.slot DIV 3) + 1, 32 * (below.slot % 3)),
                        below.digest,
                        substring(level, 32 * below.slot + 33, 64 - 32 * (below.slot % 3))
                    ))), 256)),
                    'slot',
                    CAST(below.slot DIV 3 AS INT),
                    'siblings',
                    concat(
                        below.siblings,
                        substring(level, 96 * (below.slot DIV 3) + 1, 32 * (below.slot % 3)),
                        substring(level, 32 * below.slot + 33, 64 - 32 * (below.slot % 3))
                    )
                )
            ) AS up
        FROM climb c JOIN {pages} p ON c.page = p.page AND c.position DIV {block} = p.block
    )
)
SELECT * FROM climb
"""


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values of a row: each is ``-`` if NULL, else its length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


@contextmanager
def _any_number_of_rows(spark: SparkSession) -> Iterator[None]:
    """Lets recursive queries return more rows than the session allows."""
    before = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(_ROW_LIMIT, before)


@dataclass(frozen=True)
class Manifest:
    """``leaves`` has a row per table row, ``pages`` the nodes above, and ``root`` the digest of everything (None if empty)."""

    leaves: DataFrame
    pages: DataFrame
    root: str | None

    def check(self, claimed: str) -> DataFrame:
        """The leaves with their proofs, and whether the digest in column ``claimed`` leads to the root.

        Adds ``leaf``, ``subroot`` (the group's root) and ``root``, ``proof_sha256`` (digest of all siblings on the way up,
        left to right), ``folded_root`` (what ``claimed`` leads to) and ``verified``.
        """
        spark = self.leaves.sparkSession
        start = self.leaves.select("position", "page", "slot", F.col(claimed).alias("claimed"), "subroot")
        with _any_number_of_rows(spark):
            steps = spark.sql(_CLIMB, leaves=start, pages=self.pages, block=BLOCK)
            sibling = F.when(F.col("siblings").isNotNull(), F.struct("step", "siblings"))
            proofs = materialize(
                steps.groupBy("position").agg(
                    F.array_sort(F.collect_list(sibling)).alias("siblings"),
                    F.max("subroot").alias("subroot"),
                    F.max_by("digest", "step").alias("folded"),
                )
            )
        root = F.lit(self.root).cast("string")
        path = F.array_join(F.transform("siblings", lambda s: _hex(s["siblings"])), "")
        kept = [c for c in self.leaves.columns if c not in {"position", "page", "slot", "digest", "subroot", claimed}]
        return (
            self.leaves.drop("subroot")
            .join(proofs, "position")
            .select(
                *kept,
                _hex(F.col("digest")).alias("leaf"),
                _hex(F.col("subroot")).alias("subroot"),
                root.alias("root"),
                F.sha2(path, 256).alias("proof_sha256"),
                _hex(F.col("folded")).alias("folded_root"),
                (_hex(F.col("folded")) == root).alias("verified"),
            )
        )


def _name(number: Column, height: int) -> Column:
    return number * _HEIGHTS + height


def _with_pages(nodes: DataFrame, height: int, groups: int) -> DataFrame:
    """Nodes with the name of the ``page`` above them and their ``slot`` in it; the root has neither.

    ``place`` is a node's place among the ``size`` nodes of its group on this level.  A group's last
    node goes on in the tree over all groups.
    """
    inside = F.col("size") > 1
    above = _name(F.col("start") + F.expr(f"place div {PAGE}") * PAGE ** (height + 1), height + 1)
    over = F.lit(groups > 1)
    return nodes.select(
        "*",
        F.when(inside, above).when(over, _name(F.expr(f"rank div {PAGE}"), _HEIGHTS // 2 + 1)).alias("page"),
        F.when(inside, F.col("place") % PAGE).when(over, F.col("rank") % PAGE).cast("int").alias("slot"),
    )


def _level_above(level: Column) -> Column:
    """The digests of every three neighbours of a level; the last ones may be fewer."""
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (32 * CHILDREN)).cast("int"))
    width = F.lit(32 * CHILDREN)
    digests = F.transform(runs, lambda run: F.sha2(_hex(F.substring(level, run * width + 1, width)), 256))
    return F.unhex(F.array_join(digests, ""))


def _fill_pages(nodes: DataFrame, size: Column, *carried: Column) -> DataFrame:
    """One row per ``page`` of ``nodes``: its levels, its own digest and the leaves below it.

    A page of a tree with more than ``PAGE`` nodes has all levels, even if it is the last with a single node;
    a tree's only page ends where one node is left.
    """

    def grow(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        unfinished = (F.col("size") > PAGE) | (F.octet_length(top) > 32)
        return F.when(unfinished, F.concat(levels, F.array(_level_above(top)))).otherwise(levels)

    in_order = F.transform(F.array_sort(F.collect_list(F.struct("slot", "digest"))), lambda node: F.hex(node["digest"]))
    filled = nodes.groupBy(F.col("page").alias("name")).agg(
        F.unhex(F.array_join(in_order, "")).alias("lowest"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max(size).alias("size"),
        *carried,
    )
    levels = F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array("lowest"), grow)
    return (
        filled.withColumn("levels", levels)
        .withColumn("digest", F.element_at("levels", -1))
        .withColumn("levels", F.slice("levels", 1, F.size("levels") - 1))
        .drop("lowest")
    )


def _stored(pages: DataFrame, subroot: Column) -> DataFrame:
    """Pages as a manifest keeps them, one copy per block of leaves."""
    copies = F.explode(F.expr(f"sequence(first div {BLOCK}, last div {BLOCK})")).alias("block")
    return pages.select(
        F.col("name").alias("page"), F.col("page").alias("parent"), "slot", "levels", subroot.cast("binary").alias("subroot"), copies
    )


def build_manifest(
    rows: DataFrame,
    digest: Column,
    group_column: str,
    id_column: str,
    carried: Mapping[str, Column] | None = None,
) -> Manifest:
    """The manifest of ``rows`` with a tree for each value of ``group_column``, ordered by ``id_column``.

    ``digest`` is a row's digest (see :func:`row_digest`).  Leaves keep ``id_column`` and the ``carried`` columns.
    NULL is a group and an id of its own and comes first; rows of equal ids are ordered by their
    digests, so repeated rows have a leaf each.  An empty table has no root.
    """
    extra = carried or {}
    digests = materialize(
        rows.select(
            F.col(group_column).alias("group"), F.col(id_column).alias("id"), digest.alias("digest"), *[c.alias(n) for n, c in extra.items()]
        )
    )
    ordered = add_surrogate_key(digests, "position", [F.asc_nulls_first("group"), F.asc_nulls_first("id"), F.asc("digest")])
    sizes = ordered.df.groupBy("group").agg(F.min("position").alias("start"), F.count("*").alias("size"))
    groups = add_surrogate_key(sizes, "rank", [F.asc_nulls_first("group")])
    # As with nodes, a group's row is repeated for every block of its leaves.
    by_block = groups.df.select(
        F.col("group").alias("_group"),
        "start",
        "size",
        (F.col("rank") - 1).alias("rank"),
        F.explode(F.expr(f"sequence(start div {BLOCK}, (start + size - 1) div {BLOCK})")).alias("_block"),
    )
    inside = F.expr(f"position div {BLOCK} = _block") & F.col("group").eqNullSafe(F.col("_group"))
    placed = ordered.df.join(by_block, inside).withColumns(
        {"place": F.col("position") - F.col("start"), "first": F.col("position"), "last": F.col("position")}
    )
    leaves = materialize(_with_pages(placed, 0, groups.rows))
    level, height, tops = leaves, 0, []
    stored = [rows.sparkSession.createDataFrame([], _PAGES)]
    top_columns = ["rank", "first", "last", "digest"]
    largest = groups.df.agg(F.max("size")).first()[0] or 1
    tops.append(level.where("size = 1").select(*top_columns))
    while largest > 1:
        height, largest = height + 1, -(-largest // PAGE)
        place = F.expr(f"min(place) div {PAGE}").alias("place")
        filled = _fill_pages(level.where("size > 1"), F.col("size"), F.min("start").alias("start"), F.min("rank").alias("rank"), place)
        joined = filled.withColumn("size", F.expr(f"(size + {PAGE - 1}) div {PAGE}"))
        level = materialize(_with_pages(joined, height, groups.rows))
        tops.append(level.where("size = 1").select(*top_columns))
        stored.append(_stored(level, F.when(F.col("size") == 1, F.col("digest"))))
    top = reduce(DataFrame.unionByName, tops)
    count, height = groups.rows, _HEIGHTS // 2
    while count > 1:
        height += 1
        children = top.withColumns({"page": _name(F.expr(f"rank div {PAGE}"), height), "slot": F.col("rank") % PAGE})
        filled = _fill_pages(children, F.lit(count), F.expr(f"min(rank) div {PAGE}").alias("rank"))
        count = -(-count // PAGE)
        more, above = F.lit(count > 1), _name(F.expr(f"rank div {PAGE}"), height + 1)
        top = materialize(
            filled.withColumns({"page": F.when(more, above), "slot": F.when(more, F.col("rank") % PAGE).cast("int")})
        )
        stored.append(_stored(top, F.lit(None)))
    root = top.select(_hex(F.col("digest"))).first()
    subroot = F.when(F.col("size") == 1, F.col("digest")).alias("subroot")
    leaves = leaves.select("position", "page", "slot", "digest", subroot, F.col("id").alias(id_column), *extra)
    return Manifest(leaves, reduce(DataFrame.unionByName, stored), root[0] if root else None)

"""What successive deliveries of the extract files change: record by record, in the customers, and in the monthly sales.

A valid delivery replaces everything that its file path held before.  Deliveries are applied in the order of their
time stamps.  The customers and the monthly sales are published tables that remember which deliveries they hold: a
further run applies new ones only, so a run that was stopped is simply repeated.  A delivery that arrives after a
newer one of its path was applied is left out.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.functions import repair_amount
from layerhouse.plans.merge import DELETED, KeyedTable, with_increment
from layerhouse.plans.silver import customer_columns
from layerhouse.plans.warehouse import TableVersion, Warehouse
from layerhouse.schemas import BRONZE_COLUMNS, ddl
from layerhouse.session import materialize
from layerhouse.sources.extracts import column_kinds, field_value, fields, parse_records, typed_value, validate_deliveries

DEFAULT_BROADCAST_MAX_ROWS = 1_000_000

CUSTOMERS = "crm_cust_info"
MERGED_CUSTOMERS = "crm_cust_info_merged"
#: For every customer, the best record of each file that has one.
HELD_CUSTOMERS = "crm_cust_info_held"
SALES = "crm_sales_details"
RESTATEMENTS = "sales_restatements"
_RESTATEMENT_SCHEMA = (
    "file_path string, delivered_at {time}, order_month date, lines_before bigint, lines_after bigint, "
    "sales_before bigint, sales_after bigint, own_lines bigint, own_sales bigint, step int"
)


@dataclass(frozen=True)
class Delivery:
    """A valid delivery; ``name`` identifies it among the increments of a table."""

    file_path: str
    delivered_at: str
    day: date

    @property
    def name(self) -> str:
        return json.dumps([self.file_path, self.delivered_at])

    def is_source(self) -> Column:
        """Whether a row comes from this delivery."""
        return (F.col("file_path") == self.file_path) & (F.col("delivered_at").cast("string") == self.delivered_at)


def pending_deliveries(validation: DataFrame, table: str, done: Iterable[str]) -> list[Delivery]:
    """The valid deliveries for ``table`` still to be applied, oldest first: one small row per file and delivery."""
    newest: dict[str, str] = {}
    for path, delivered_at in map(json.loads, done):
        newest[path] = max(delivered_at, newest.get(path, ""))
    chosen = validation.where(F.col("valid") & (F.col("target_table") == table)).select(
        "file_path", F.col("delivered_at").cast("string").alias("at"), F.to_date("delivered_at").alias("day")
    )
    found = [Delivery(r.file_path, r.at, r.day) for r in chosen.collect() if r.at > newest.get(r.file_path, "")]
    return sorted(found, key=lambda d: (d.delivered_at, d.file_path))


def _lines_of(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The data lines of some deliveries, with the other columns of ``deliveries``."""
    if deliveries.count() <= DEFAULT_BROADCAST_MAX_ROWS:
        deliveries = F.broadcast(deliveries)
    return lines.where("line_no > 1").join(deliveries, ["file_path", "delivered_at"])


# Records added, removed and changed.


def _record(line: Column, table: Column) -> Column:
    """A good line's values as text: integers as plain digits and dates as YYYY-MM-DD, however they were written."""
    def text(raw: Column, kind: Column) -> Column:
        return (
            F.when(kind == "string", field_value(raw))
            .when(kind == "date", typed_value(raw, "date").cast("string"))
            .otherwise(typed_value(raw, "bigint").cast("string"))
        )

    return F.zip_with(fields(line), column_kinds(table), text)


def delivery_changes(lines: DataFrame) -> DataFrame:
    """Records that a path's delivery holds in another number than the valid delivery before it.

    Deliveries are first reduced to one row per different record.  Each of these is compared with the delivery before
    and serves the one after it, so all pairs of deliveries are compared in one aggregation.
    ``change`` tells whether the record's first value is new, gone, or in both deliveries.
    """
    in_order = Window.partitionBy("file_path").orderBy("delivered_at")
    valid = validate_deliveries(lines).where("valid").select("file_path", "delivered_at", "target_table")
    pairs = materialize(
        valid.withColumns({"before": F.lag("delivered_at").over(in_order), "after": F.lead("delivered_at").over(in_order)})
    )
    record = _record(F.col("line"), F.col("target_table")).alias("record")
    counted = (
        _lines_of(lines, pairs)
        .select("file_path", "delivered_at", "before", "after", record)
        .groupBy("file_path", "delivered_at", "before", "after", "record")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    none = F.lit(0).cast("bigint")
    as_later = F.struct(F.col("delivered_at").alias("at"), F.col("before").alias("previous"), none.alias("old"), F.col("copies").alias("new"))
    as_earlier = F.struct(F.col("after").alias("at"), F.col("delivered_at").alias("previous"), F.col("copies").alias("old"), none.alias("new"))
    compared = materialize(
        counted.select("file_path", "record", F.explode(F.array(as_later, as_earlier)).alias("side"))
        .where("side.at is not null and side.previous is not null")
        .groupBy("file_path", "side.at", "side.previous", "record")
        .agg(F.sum("side.old").alias("copies_before"), F.sum("side.new").alias("copies_after"))
    )
    first = F.get("record", F.lit(0))
    known = compared.groupBy(F.col("file_path").alias("_path"), F.col("at").alias("_at"), first.alias("_first")).agg(
        F.max(F.col("copies_before") > 0).alias("_before"), F.max(F.col("copies_after") > 0).alias("_after")
    )
    same = (F.col("file_path") == F.col("_path")) & (F.col("at") == F.col("_at")) & first.eqNullSafe(F.col("_first"))
    return compared.where("copies_before <> copies_after").join(known, same).select(
        "file_path",
        F.col("at").alias("delivered_at"),
        F.col("previous").alias("previous_delivered_at"),
        "record",
        F.when(~F.col("_before"), "added").when(~F.col("_after"), "removed").otherwise("changed").alias("change"),
        "copies_before",
        "copies_after",
    )


# Customers.


def _best_records(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery and customer, the record that counts: the latest, a missing date being latest, then the last line.

    Structs compare field by field, so the largest ``record`` of several files is the one that counts among them.
    """
    records = parse_records(_lines_of(lines, deliveries), CUSTOMERS, keep_source=True)
    order = [F.col("cst_create_date").isNull().alias("undated"), F.col("cst_create_date"), F.col("line_no"), F.col("file_path")]
    rest = [F.col(c) for c, _ in BRONZE_COLUMNS[CUSTOMERS] if c not in ("cst_id", "cst_create_date")]
    return records.groupBy("file_path", "delivered_at", "cst_id").agg(F.max(F.struct(*order, *rest)).alias("record"))


def _merge_customers(wh: Warehouse, best: DataFrame, delivery: Delivery) -> None:
    """Applies one delivery to the published customers, and to the records held for them, in one step."""
    versions = wh.versions("silver")
    held = KeyedTable(wh, "silver", HELD_CUSTOMERS, "cst_id", versions[HELD_CUSTOMERS])
    merged = KeyedTable(wh, "silver", MERGED_CUSTOMERS, "cst_id", versions[MERGED_CUSTOMERS])
    new = best.where(delivery.is_source()).select("cst_id", "record")
    from_path = F.array_contains("files", delivery.file_path)
    earlier = wh.read_files(held.version.files).where(from_path).select("cst_id")
    touched = held.read(set(held.ranges_with(new.select("cst_id").unionByName(earlier))))
    both = new.select("cst_id", "record", F.lit(None).cast(touched.schema["records"].dataType).alias("records")).unionByName(
        touched.select("cst_id", F.lit(None).cast(new.schema["record"].dataType).alias("record"), "records")
    )
    others = F.filter(F.coalesce("before", F.array()), lambda r: r["file_path"] != delivery.file_path)
    own = F.when(F.col("record").isNull(), F.array()).otherwise(F.array("record"))
    compared = (
        both.groupBy("cst_id")
        .agg(F.max("record").alias("record"), F.max("records").alias("before"))
        .withColumn("after", F.array_sort(F.concat(others, own)))
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select("cst_id", "after", F.array_max("before").alias("old"), F.array_max("after").alias("new"))
    )
    silver = [F.when(F.col(r).isNotNull(), F.struct(*customer_columns(f"{r}."))).alias(r) for r in ("old", "new")]
    changes = materialize(compared.select("cst_id", "after", *silver))
    records = changes.select(
        "cst_id", F.transform("after", lambda r: r["file_path"]).alias("files"), F.col("after").alias("records"), F.col("new").isNull().alias(DELETED)
    )
    customers = changes.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "cst_id", "new.*", F.lit(delivery.day).alias("dwh_load_date"), F.col("new").isNull().alias(DELETED)
    )
    files = [*with_increment(merged.merge(customers), merged.version, delivery.name), *held.merge(records)]
    wh.publish(files, max(held.version.at, merged.version.at))


def merge_customer_deliveries(wh: Warehouse, lines: DataFrame, restart: bool = False) -> DataFrame:
    """Merges every new delivery of the customer files into a published table; returns the table.

    Customers whose silver row differs are inserted, updated or deleted and stamped with the day of the delivery in
    ``dwh_load_date``.  Files without such customers stay as they are.  ``restart`` begins with an empty table.
    """
    validation = materialize(validate_deliveries(lines))
    of_customers = validation.where(F.col("valid") & (F.col("target_table") == CUSTOMERS))
    best = materialize(_best_records(lines, of_customers.select("file_path", "delivered_at")))
    done = wh.version("silver", MERGED_CUSTOMERS)
    if restart or not done.files:
        held = best.limit(0).select("cst_id", F.array(F.lit("")).alias("files"), F.array("record").alias("records"))
        columns = [*BRONZE_COLUMNS[CUSTOMERS], ("dwh_load_date", "date")]
        empty = wh.spark.createDataFrame([], ddl(columns))
        wh.publish([wh.stage(empty, "silver", MERGED_CUSTOMERS, "empty"), wh.stage(held, "silver", HELD_CUSTOMERS, "empty")])
        done = TableVersion([], frozenset(), 0)
    for delivery in pending_deliveries(validation, CUSTOMERS, done.increments):
        _merge_customers(wh, best, delivery)
    return wh.table("silver", MERGED_CUSTOMERS)


# Monthly sales.


def _restate(wh: Warehouse, sums: DataFrame, delivery: Delivery, step: int) -> None:
    """Appends the months that one delivery changes, with the report's values before and after it.

    A month's latest row holds its current values, and the latest of a file path what that path adds to them.
    """
    stored = wh.table("reports", RESTATEMENTS)
    own = F.when(F.col("file_path") == delivery.file_path, F.struct("step", "own_lines", "own_sales"))
    before = stored.groupBy(F.col("order_month").alias("_month")).agg(
        F.max(F.struct("step", "lines_after", "sales_after")).alias("all"), F.max(own).alias("own")
    )
    new = sums.where(delivery.is_source()).select("order_month", "lines", "sales", F.lit(True).alias("found"))
    both = new.join(before, F.col("order_month").eqNullSafe(F.col("_month")), "full")
    names = {"lines": "lines", "sales": "sales", "lines_before": "all.lines_after", "sales_before": "all.sales_after"}
    names |= {"_own_lines": "own.own_lines", "_own_sales": "own.own_sales"}
    filled = both.select(
        F.when(F.col("found"), F.col("order_month")).otherwise(F.col("_month")).alias("order_month"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(name) for name, c in names.items()],
    )
    time = stored.schema["delivered_at"].dataType
    changed = filled.where("lines <> _own_lines or sales <> _own_sales").select(
        F.lit(delivery.file_path).alias("file_path"),
        F.lit(delivery.delivered_at).cast(time).alias("delivered_at"),
        "order_month",
        "lines_before",
        F.expr("lines_before + lines - _own_lines").alias("lines_after"),
        "sales_before",
        F.expr("sales_before + sales - _own_sales").alias("sales_after"),
        F.col("lines").alias("own_lines"),
        F.col("sales").alias("own_sales"),
        F.lit(step).alias("step"),
    )
    wh.append(changed, "reports", RESTATEMENTS, delivery.name)


def restate_sales(wh: Warehouse, lines: DataFrame, restart: bool = False) -> DataFrame:
    """Applies every new delivery of the sales files to the stored monthly sales; returns all changes so far.

    Sales lines are read once and summed per delivery and month; after that only the months that a delivery changes
    are computed and stored.  ``restart`` begins with an empty report.
    """
    validation = materialize(validate_deliveries(lines))
    of_sales = validation.where(F.col("valid") & (F.col("target_table") == SALES)).select("file_path", "delivered_at")
    amount = repair_amount("sls_sales", "sls_quantity", "sls_price")
    sums = materialize(
        parse_records(_lines_of(lines, of_sales), SALES, keep_source=True)
        .groupBy("file_path", "delivered_at", F.trunc("sls_order_dt", "month").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(amount), F.lit(0)).alias("sales"))
    )
    done = wh.version("reports", RESTATEMENTS)
    if restart or not done.files:
        time = lines.schema["delivered_at"].dataType.simpleString()
        wh.full_refresh(wh.spark.createDataFrame([], _RESTATEMENT_SCHEMA.format(time=time)), "reports", RESTATEMENTS)
        done = TableVersion([], frozenset(), 0)
    for step, delivery in enumerate(pending_deliveries(validation, SALES, done.increments), len(done.increments)):
        _restate(wh, sums, delivery, step)
    return wh.table("reports", RESTATEMENTS).drop("own_lines", "own_sales", "step")

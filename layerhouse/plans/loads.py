"""Layer loads: silver as one unit, gold published together, quality suites stored for review.

The suites share scans: all row rules of one relation are evaluated in a single
pass that stores the violating rows with one flag per rule, and each rule's
rows and count are then read from that much smaller table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.operators.quality import RowRule, flag_column, flagged_rows
from layerhouse.plans.extract_loads import bronze_tables_after, land_folder, load_landed
from layerhouse.plans.gold import GoldLayer, build_gold
from layerhouse.plans.gold_checks import (
    GOLD_CHECKS,
    GOLD_COUNT_COLUMNS,
    gold_row_rules,
    with_dimension_flags,
)
from layerhouse.plans.silver import DEFAULT_AS_OF, build_silver
from layerhouse.plans.silver_checks import SILVER_CHECKS, silver_row_rules
from layerhouse.plans.warehouse import (
    AuditEntry,
    StagedTable,
    Warehouse,
    layer_entry,
    now,
    run_concurrently,
)
from layerhouse.schemas import TABLE_ORDER
from layerhouse.session import materialize

# Silver tables whose build shuffles; a suite checkpoints them once instead of rebuilding them per check.
SHUFFLED_SILVER_TABLES = ("crm_cust_info", "crm_prd_info")

SUITE_SCHEMA = "check_id string, check_name string, kind string, violations bigint, passed boolean"


@dataclass
class LayerLoad:
    """Outcome of a layer load: the staged tables (published or not) and their audit entries."""

    staged: dict[str, StagedTable]
    audit: list[AuditEntry]
    published: bool


def _stage_all(
    wh: Warehouse, layer: str, tables: dict[str, DataFrame], order: list[str]
) -> LayerLoad:
    """Writes every table (concurrently); raises, after auditing, if any write failed."""

    def stage(name: str):
        def task():
            started = now()
            try:
                st = wh.stage(tables[name], layer, name)
            except Exception as exc:
                return None, AuditEntry(layer, name, "failed", None, started, now(), str(exc))
            return st, AuditEntry(layer, name, "staged", st.rows, started, now())

        return task

    results = run_concurrently([stage(name) for name in order])
    staged = {name: st for name, (st, _) in zip(order, results) if st is not None}
    audit = [entry for _, entry in results]
    failed = [e for e in audit if e.status == "failed"]
    if failed:
        wh.record([*audit, layer_entry(layer, audit)])
        raise RuntimeError(f"{layer} load failed, nothing published: {failed[0].table_name}: {failed[0].error}")
    return LayerLoad(staged, audit, False)


def _publish(wh: Warehouse, load: LayerLoad) -> LayerLoad:
    wh.create_namespaces()
    try:
        wh.publish(load.staged.values())
    except Exception as exc:
        for e in load.audit:
            e.status, e.error = "failed", f"not published: {exc}"
        wh.record([*load.audit, layer_entry(load.audit[0].layer, load.audit)])
        raise
    for e in load.audit:
        e.status = "published"
    wh.record([*load.audit, layer_entry(load.audit[0].layer, load.audit)])
    return LayerLoad(load.staged, load.audit, True)


def load_silver(
    wh: Warehouse, bronze: dict[str, DataFrame], as_of: date = DEFAULT_AS_OF
) -> LayerLoad:
    """Writes the six silver tables and publishes them only if all six were written.

    A rerun writes new versions and switches to them, so it replaces earlier
    content instead of appending to it.
    """
    silver = build_silver(bronze, as_of)
    return _publish(wh, _stage_all(wh, "silver", silver, TABLE_ORDER))


def loaded_tables(wh: Warehouse, load: LayerLoad) -> dict[str, DataFrame]:
    """The tables exactly as ``load`` wrote them, whatever other loads publish meanwhile."""
    return {name: wh.read_staged(st) for name, st in load.staged.items()}


def publish_gold(wh: Warehouse, silver: dict[str, DataFrame]) -> tuple[LayerLoad, GoldLayer]:
    """Builds the star schema, writes all three relations and publishes them together.

    The fact is written from the same checkpointed dimensions whose keys it
    holds, so the published fact and dimensions always belong together.
    """
    gold = build_gold(silver)
    tables = {
        "dim_customer": gold.dim_customer,
        "dim_products": gold.dim_products,
        "fact_sales": gold.fact_sales,
    }
    load = _publish(wh, _stage_all(wh, "gold", tables, list(tables)))
    published = GoldLayer(
        *[wh.read_staged(load.staged[name]) for name in tables],
        gold.customer_rows,
        gold.product_rows,
    )
    return load, published


def row_counts(load: LayerLoad) -> list[tuple[str, int]]:
    """(table name, rows written) per table of a load, in load order."""
    return [(name, st.rows) for name, st in load.staged.items()]


def _checked(results: list) -> list:
    for result in results:
        if isinstance(result, Exception):
            raise result
    return results


def _rule_passes(
    wh: Warehouse, suite: str, bases: dict[str, DataFrame], rules: dict[str, list[RowRule]]
) -> dict[str, tuple[RowRule, DataFrame]]:
    """One pass per relation over all of its row rules; returns rule name -> (rule, flagged rows).

    The flagged rows (rows violating at least one rule, with one flag column
    per rule) are stored as ``quality_<suite>.flags_<relation>``; every later
    step reads that table, never the relation again.
    """
    names = list(rules)
    staged = _checked(
        run_concurrently(
            [
                (lambda b=b: wh.stage(flagged_rows(bases[b], rules[b]), f"quality_{suite}", f"flags_{b}"))
                for b in names
            ]
        )
    )
    out = {}
    for b, st in zip(names, staged):
        flagged = wh.read_staged(st)
        for rule in rules[b]:
            out[rule.name] = (rule, flagged)
    return out


def run_suite(
    wh: Warehouse,
    suite: str,
    checks: list,
    passes: dict[str, tuple[RowRule, DataFrame]],
    count_columns: dict[str, str] | None = None,
) -> list[tuple]:
    """Runs a suite and stores every check's rows under ``quality_<suite>.<check name>``.

    ``checks`` holds ``(check_id, check_name, kind, run)`` where ``run()``
    returns the check's DataFrame.  Checks that are row rules in ``passes``
    take their rows from the stored flagged rows instead.  Rules count their
    rows (all of them); counts report their single value; profiles have no
    verdict.
    """
    count_columns = count_columns or {}

    def one(check_id, name, kind, run):
        def task():
            if name in passes:
                rule, flagged = passes[name]
                hits = flagged.where(F.col(flag_column(rule)))
                if kind == "count":
                    result = hits.agg(F.count(F.lit(1)).alias(count_columns[name]))
                else:
                    result = hits.select(*rule.output_names)
            else:
                result = run()
            st = wh.stage(result, f"quality_{suite}", name)
            if kind == "rule":
                violations = st.rows
            elif kind == "count":
                stored = wh.read_staged(st)
                violations = int(stored.agg(F.sum(stored.columns[0])).first()[0] or 0)
            else:
                violations = None
            passed = None if violations is None else violations == 0
            return (check_id, name, kind, violations, passed)

        return task

    return _checked(run_concurrently([one(*check) for check in checks]))


def silver_suite(wh: Warehouse, silver: dict[str, DataFrame], as_of: date = DEFAULT_AS_OF) -> list[tuple]:
    """The twenty silver checks; row rules read each silver table once.

    Tables whose silver build shuffles (latest customer record, product
    validity windows) are checkpointed because several checks read them; the
    others are projections of their bronze scans and are recomputed with only
    the columns each check needs.
    """
    fixed = {
        name: materialize(df) if name in SHUFFLED_SILVER_TABLES else df for name, df in silver.items()
    }
    passes = _rule_passes(wh, "silver", fixed, silver_row_rules(as_of))
    checks = [(cid, name, kind, (lambda f=f: f(fixed, as_of))) for cid, name, kind, f in SILVER_CHECKS]
    return run_suite(wh, "silver", checks, passes)


def gold_suite(wh: Warehouse, gold: GoldLayer) -> list[tuple]:
    """The twenty-three gold checks; row rules and counts read each relation once.

    The fact is stored first, as ``quality_gold.fact_sales``, so its keys are looked up once.  Its rules and
    counts then run over one pass with its dimension flags, and the two fact profiles read only the columns
    they need.
    """
    stored = wh.read_staged(wh.stage(gold.fact_sales, "quality_gold", "fact_sales"))
    gold = replace(gold, fact_sales=stored, looked_up=None)
    bases = {
        "dim_customer": gold.dim_customer,
        "dim_products": gold.dim_products,
        "fact": with_dimension_flags(gold),
    }
    passes = _rule_passes(wh, "gold", bases, gold_row_rules())
    checks = [(cid, name, kind, (lambda f=f: f(gold))) for cid, name, kind, f in GOLD_CHECKS]
    return run_suite(wh, "gold", checks, passes, GOLD_COUNT_COLUMNS)


def load_fact_increments(wh: Warehouse, gold: GoldLayer, table: str = "fact_sales_by_year") -> list[tuple]:
    """Loads the sales fact into ``gold.<table>`` year by year, oldest first and undated lines last.

    The fact is computed and written once, partitioned by year; an increment then publishes the files of its
    year.  Each is loaded twice, as after a stop, and the second load adds nothing.  Returns (year, rows
    appended, sales appended, rows in the table) per increment.
    """
    fact = gold.fact_sales
    prepared = f"{wh.path('gold', table)}/prepared"
    fact.withColumn("order_year", F.year("order_date")).write.partitionBy("order_year").parquet(prepared)
    schema = T.StructType([*fact.schema, T.StructField("order_year", T.IntegerType())])
    written = wh.spark.read.schema(schema).parquet(prepared)
    # One row per calendar year.
    years = (
        written.groupBy("order_year")
        .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("sales"))
        .orderBy(F.col("order_year").asc_nulls_last())
        .collect()
    )
    wh.publish([wh.stage(fact.limit(0), "gold", table, "empty")])
    report = []
    for year in years:
        folder = "__HIVE_DEFAULT_PARTITION__" if year.order_year is None else year.order_year
        files = StagedTable("gold", table, f"{prepared}/order_year={folder}", fact.schema, year.rows, 0.0, f"year {year.order_year}")
        added = sum(wh.append_files([files]) for _ in range(2))
        report.append((year.order_year, added, year.sales if added else 0, wh.table("gold", table).count()))
    return report


def refresh_from_landing(wh: Warehouse, folders: Sequence[str], as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Takes in folders of landing CSV files in order and refreshes bronze, silver and gold from them.

    A file with a bad line is rejected whole, and its path keeps the rows it had.  ``as_of`` is the load date,
    after which birth dates count as wrong.  Returns ``layer``, ``table_name`` and ``row_count`` of all fifteen tables, and for
    bronze the files loaded and rejected so far.
    """
    for folder in folders:
        land_folder(wh, folder)
    bronze = load_landed(wh)
    silver = load_silver(wh, bronze_tables_after(wh, bronze), as_of)
    gold, _ = publish_gold(wh, loaded_tables(wh, silver))
    rows = [(e.layer, e.table_name, e.rows_written) for e in [*bronze.audit, *silver.audit, *gold.audit]]
    tables = wh.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
    files = wh.table("landing", "files").groupBy(F.col("target_table").alias("table_name"), F.lit("bronze").alias("layer")).agg(
        F.count_if("valid").alias("files_loaded"), F.count_if(~F.col("valid")).alias("files_rejected")
    )
    in_bronze = F.col("layer") == "bronze"
    return tables.join(files, ["layer", "table_name"], "left").select(
        "layer",
        "table_name",
        "row_count",
        *[F.when(in_bronze, F.coalesce(c, F.lit(0))).alias(c) for c in ("files_loaded", "files_rejected")],
    )

"""Layer refreshes: raw extracts -> cleaned tables -> star schema -> report views.

Each refresh writes new table versions and commits them through
``sinks.tables.TableStore``, so a failing or interrupted refresh never
leaves an empty or partial table: readers keep seeing the previous
commit. Every refresh appends one audit row per table (rows, seconds,
status, error text). Rerunning on the same inputs gives the same stored
contents, since tables are replaced, never appended to.
"""

from __future__ import annotations

import datetime as dt
import re
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprocket.operators.keys import temporary_key_tables
from sprocket.plans import erasure, reports
from sprocket.plans.checks import quality_summary
from sprocket.plans.gold import StarSchema
from sprocket.plans.silver import SILVER_BUILDERS, SilverTables
from sprocket.sinks.files import remove_own
from sprocket.sinks.tables import TableStore, Written, new_version
from sprocket.sources.csv import BAD, REJECT_SCHEMA, parse_extract
from sprocket.sources.raw import RawTables, conform
from sprocket.sources.schemas import CLEAN_SCHEMAS, GOLD_SCHEMAS, GOLD_TABLES, RAW_SCHEMAS, RAW_TABLES

LAYERS = ("bronze", "silver", "gold")
FACT_PARTITION = "order_year"
REJECTS_TABLE = "load_rejects"
QUALITY_TABLE = "_quality"
GATE_CHECKS = ("check_primary_key", "check_untrimmed", "check_non_negative")
REPORT_VIEWS = ("customer_report", "product_report")
VERSIONED_TABLES = ("crm_cust_info", "crm_prd_info")  # cleaned by comparing all versions of a key, others row by row

AUDIT_OUTPUT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


class RefreshFailed(RuntimeError):
    """A layer refresh failed for some tables; ``audit`` holds every table's outcome."""

    def __init__(self, layer: str, audit: list[dict]):
        failed = [a for a in audit if a["status"] != "OK"]
        detail = "; ".join(f"{a['table_name']}: {a['error']}" for a in failed)
        super().__init__(f"{layer} refresh failed for {len(failed)} table(s): {detail}")
        self.layer = layer
        self.audit = audit


def _utcnow() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _attempt(outcomes: list[dict], written: list[Written], table: str, write: Callable[[dict], Written]) -> None:
    """Write one table of a layer; its outcome is noted and a failure does not stop the others."""
    start = time.monotonic()
    outcome = {"table_name": table, "rows_loaded": None, "rows_rejected": None, "error": None}
    try:
        new = write(outcome)
        written.append(new)
        outcome.update(status="OK", rows_loaded=new.rows)
    except Exception as exc:
        outcome.update(status="FAILED", error=f"{type(exc).__name__}: {exc}")
    outcome["seconds"] = time.monotonic() - start
    outcomes.append(outcome)


def _finish_layer(
    store: TableStore, layer: str, run_id: str, started: float, outcomes: list[dict], written: list[Written],
    all_or_nothing: bool = False,
) -> list[dict]:
    """Commit what was written, add the outcomes to the audit table, and raise if a table failed."""
    failed = any(o["status"] != "OK" for o in outcomes)
    if failed and all_or_nothing:
        _withdraw(outcomes)
        written = []
    store.commit(written)
    _audit(store, layer, run_id, started, outcomes)
    if failed:
        raise RefreshFailed(layer, outcomes)
    return outcomes


def _withdraw(outcomes: list[dict]) -> None:
    """Note that tables that were written do not become current."""
    for o in outcomes:
        if o["status"] == "OK":
            o.update(status="FAILED", rows_loaded=None, error="not committed: another table failed")


def _audit(store: TableStore, layer: str, run_id: str, started: float, outcomes: list[dict]) -> None:
    total = time.monotonic() - started
    store.append_audit([
        (run_id, layer, o["table_name"], o["rows_loaded"], o["rows_rejected"], o["seconds"], total, o["status"], o["error"], _utcnow())
        for o in outcomes
    ])


def audit_frame(spark: SparkSession, outcomes: list[dict]) -> DataFrame:
    """The (table_name, rows_loaded, status) rows of one layer refresh."""
    return spark.createDataFrame([(o["table_name"], o["rows_loaded"], o["status"]) for o in outcomes], AUDIT_OUTPUT)


def prepare_catalog(store: TableStore) -> None:
    """Create the three layer databases and declare their tables if they are missing."""
    store.ensure_databases(LAYERS)
    store.ensure_tables("bronze", RAW_SCHEMAS)
    store.ensure_tables("silver", CLEAN_SCHEMAS)
    store.ensure_tables("gold", {t: GOLD_SCHEMAS[t] for t in ("dim_customers", "dim_products")})


def load_bronze(
    spark: SparkSession,
    store: TableStore,
    source_dir: str,
    run_id: str,
    file_names: Mapping[str, str] | None = None,
    keep_rejects: bool = False,
) -> list[dict]:
    """Load the six CSV extracts into the raw layer, replacing each table in full.

    With ``keep_rejects`` false, one malformed line fails its table: the table
    keeps its previous contents and the job raises after auditing every table.
    With ``keep_rejects`` true, malformed lines go to the ``load_rejects`` table
    (table, file, line number, raw text) and the good lines are loaded.
    """
    prepare_catalog(store)
    started = time.monotonic()
    names = {t: f"{t}.csv" for t in RAW_TABLES} | dict(file_names or {})
    outcomes, written = [], []
    rejects = spark.createDataFrame([], REJECT_SCHEMA)
    for table in RAW_TABLES:
        extract = parse_extract(spark, f"{source_dir.rstrip('/')}/{names[table]}", RAW_SCHEMAS[table], table)

        def write(outcome: dict) -> Written:
            checked = Observation(f"bad_{table}_{run_id}")
            lines = extract.flagged().observe(checked, extract.malformed().alias("bad"))
            new = store.write(lines.where(~F.col(BAD)).drop(BAD), "bronze", table)
            outcome["rows_rejected"] = bad = checked.get["bad"]
            if bad and not keep_rejects:
                raise ValueError(f"{bad} malformed line(s) in {names[table]}")
            return new

        _attempt(outcomes, written, table, write)
        if outcomes[-1]["status"] == "OK" and outcomes[-1]["rows_rejected"]:
            rejects = rejects.unionByName(extract.rejects())
    if keep_rejects:
        written.append(store.write(rejects, "bronze", REJECTS_TABLE))
    return _finish_layer(store, "bronze", run_id, started, outcomes, written)


def load_bronze_tables(store: TableStore, raw: RawTables, run_id: str) -> list[dict]:
    """Store already-typed raw tables (e.g. Parquet extracts) as the raw layer."""
    prepare_catalog(store)
    started = time.monotonic()
    outcomes, written = [], []
    for table, df in raw.as_dict().items():
        _attempt(outcomes, written, table, lambda _: store.write(conform(df, table), "bronze", table))
    return _finish_layer(store, "bronze", run_id, started, outcomes, written)


def load_silver(
    spark: SparkSession, store: TableStore, as_of: dt.date, loaded_at: dt.datetime, run_id: str
) -> list[dict]:
    """Refresh the six cleaned tables from the committed raw tables.

    The six refreshes are independent: a failing one keeps its previous
    contents, the others still commit, and the job raises after auditing.
    """
    prepare_catalog(store)
    started = time.monotonic()
    current = store.current_versions("bronze")
    outcomes, written = [], []
    for table, build in SILVER_BUILDERS.items():

        def write(_: dict) -> Written:
            if table not in current:
                raise KeyError(f"bronze.{table} has never been loaded")
            raw = spark.read.parquet(store.version_path("bronze", table, current[table].version))
            return store.write(build(conform(raw, table), as_of, loaded_at), "silver", table)

        _attempt(outcomes, written, table, write)
    return _finish_layer(store, "silver", run_id, started, outcomes, written)


def load_times(store: TableStore) -> DataFrame:
    """What every load of the raw and the cleaned layer did, from the stored audit of all runs.

    One row for each run, layer and table, and one with ``table_name`` 'total' for each run and
    layer. ``seconds`` are whole seconds; those of a total span the layer's load from start to end.
    """
    audit = store.read_audit().where(F.col("layer").isin("bronze", "silver"))
    whole = lambda seconds: F.floor(seconds).cast("bigint").alias("seconds")
    tables = audit.select("run_id", "layer", "table_name", "rows_loaded", whole(F.col("seconds")), "status", "error")
    totals = audit.groupBy("run_id", "layer").agg(
        F.lit("total").alias("table_name"),
        F.sum("rows_loaded").alias("rows_loaded"),
        whole(F.max("layer_seconds")),
        F.when(F.bool_and(F.col("status") == "OK"), "OK").otherwise("FAILED").alias("status"),
        F.lit(None).cast("string").alias("error"),
    )
    return tables.unionByName(totals)


def stored_raw(store: TableStore) -> RawTables:
    """The committed raw tables."""
    return RawTables(**store.read_layer("bronze", RAW_TABLES))


def stored_silver(store: TableStore) -> SilverTables:
    tables = store.read_layer("silver", list(CLEAN_SCHEMAS))
    return SilverTables(**tables)


def build_gold(spark: SparkSession, store: TableStore, run_id: str, cleaned: SilverTables | None = None) -> list[dict]:
    """Build and store both dimensions and the fact as one commit, from ``cleaned`` or the committed cleaned layer.

    The dimensions are written first and the fact looks its keys up in the
    written dimensions, so fact keys always refer to the stored rows. The
    three tables become current together, or none of them does.
    """
    prepare_catalog(store)
    started = time.monotonic()
    outcomes, written = _write_star(store, cleaned or stored_silver(store))
    result = _finish_layer(store, "gold", run_id, started, outcomes, written, all_or_nothing=True)
    publish_gold_views(store)
    return result


def _write_star(store: TableStore, cleaned: SilverTables) -> tuple[list[dict], list[Written]]:
    """Write the dimensions, then the fact with their keys, as versions that are not yet current."""
    outcomes, written = [], []
    star = StarSchema.from_silver(cleaned)

    def write_fact(_: dict) -> Written:
        stored = StarSchema(
            silver=star.silver,
            dim_customers=_read_new(store, written, "dim_customers"),
            dim_products=_read_new(store, written, "dim_products"),
        )
        # each task writes a file for each of its years; gathering years first would shuffle all lines once more
        fact = stored.fact_sales().withColumn(FACT_PARTITION, F.year("order_date"))
        return store.write(fact, "gold", "fact_sales", partition_by=[FACT_PARTITION])

    with temporary_key_tables(store.spark):
        _attempt(outcomes, written, "dim_customers", lambda _: store.write(star.dim_customers(), "gold", "dim_customers"))
        _attempt(outcomes, written, "dim_products", lambda _: store.write(star.dim_products(), "gold", "dim_products"))
    _attempt(outcomes, written, "fact_sales", write_fact)
    return outcomes, written


def _read_new(store: TableStore, written: list[Written], table: str) -> DataFrame:
    """A table as just written, whether it is current yet or not."""
    for w in written:
        if w.table == table:
            return store.spark.read.parquet(store.version_path(w.layer, w.table, w.version))
    raise RuntimeError(f"{table} was not written")


def stored_gold(store: TableStore) -> dict[str, DataFrame]:
    """The committed gold tables in their declared columns (the fact's partition column dropped)."""
    return {t: _declared(df, t) for t, df in store.read_layer("gold", list(GOLD_TABLES)).items()}


def _declared(df: DataFrame, table: str) -> DataFrame:
    return df.select([F.col(f.name) for f in GOLD_SCHEMAS[table]])


def stored_star(store: TableStore) -> StarSchema:
    """The star schema as last committed."""
    gold = stored_gold(store)
    return StarSchema.from_gold(gold["dim_customers"], gold["dim_products"], gold["fact_sales"])


def stored_years(store: TableStore, first_year: int, last_year: int) -> StarSchema:
    """The committed star schema with the fact of the given order years; other years are not read."""
    gold = stored_gold(store)
    fact = store.read("gold", "fact_sales").where(F.col(FACT_PARTITION).between(first_year, last_year))
    fact = fact.select([F.col(f.name) for f in GOLD_SCHEMAS["fact_sales"]])
    return StarSchema.from_gold(gold["dim_customers"], gold["dim_products"], fact)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or redefine a named session view other queries read."""
    df.createOrReplaceTempView(name)
    return df


def publish_gold_views(store: TableStore) -> None:
    """Name the committed gold tables as session views, and the fact in the catalog without its storage column."""
    for table, df in stored_gold(store).items():
        publish_view(df, table)
    store.publish_columns("gold", "fact_sales", GOLD_SCHEMAS["fact_sales"].names)


def publish_reports(store: TableStore, as_of: dt.date) -> list[Written]:
    """Store both report marts over the committed star schema, named in the catalog and as session views."""
    marts = _report_marts(stored_star(store), as_of)
    store.ensure_tables("gold", {name: df.schema for name, df in marts.items()})
    written = [store.write(df, "gold", name) for name, df in marts.items()]
    store.commit(written)
    publish_report_views(store)
    return written


def _report_marts(star: StarSchema, as_of: dt.date) -> dict[str, DataFrame]:
    return {"customer_report": reports.customer_report(star, as_of), "product_report": reports.product_report(star, as_of)}


def publish_report_views(store: TableStore) -> None:
    for name, df in store.read_layer("gold", REPORT_VIEWS).items():
        publish_view(df, name)


REFRESH_OUTPUT = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def refresh_warehouse(
    spark: SparkSession,
    store: TableStore,
    source_dir: str,
    as_of: dt.date,
    loaded_at: dt.datetime,
    run_id: str,
    file_names: Mapping[str, str] | None = None,
    purge: bool = False,
) -> DataFrame:
    """Raw, cleaned, gold, then report views, in order; a failing layer stops the run.

    Later layers are not touched when an earlier one fails, so they keep
    their previous commits. With ``purge``, the contents that a layer replaces are removed as soon as
    the new ones are current (see ``TableStore.purge``), so storage holds one layer twice at most.
    Returns one row per stored table or view.
    """
    layers = {
        "bronze": lambda: load_bronze(spark, store, source_dir, run_id, file_names),
        "silver": lambda: load_silver(spark, store, as_of, loaded_at, run_id),
        "gold": lambda: build_gold(spark, store, run_id),
    }
    rows = []
    for layer, load in layers.items():
        rows += [(layer, o["table_name"], o["rows_loaded"]) for o in load()]
        if purge:
            store.purge()
    rows += _reports(store, as_of, run_id)
    if purge:
        store.purge()
    return spark.createDataFrame(rows, REFRESH_OUTPUT)


def _has_delivery(store: TableStore, layer: str, tables: Iterable[str], delivery_id: str) -> bool:
    current = store.current_versions(layer)
    return all(t in current and any(f.split("-", 2)[2:] == [delivery_id] for f in current[t].folders) for t in tables)


def apply_delivery(
    spark: SparkSession,
    store: TableStore,
    delivery: Mapping[str, DataFrame],
    delivery_id: str,
    as_of: dt.date,
    loaded_at: dt.datetime,
    run_id: str,
) -> bool:
    """Add a delivery of new and changed raw rows, given by table name, to all layers.

    Its rows are stored beside the earlier ones, which are neither loaded nor cleaned again, except
    that the cleaned customers and products are picked anew from all stored versions. A late
    customer or product may change any earlier line, so the dimensions and the fact are then built
    from the stored cleaned tables and switch together.

    A delivery is known by its id (letters, digits, ``_``, ``.`` and ``-``). One that is stored
    already changes nothing, and the result is False; one that failed goes on where it stopped.
    """
    if not re.fullmatch(r"[\w.-]+", delivery_id, re.ASCII):
        raise ValueError(f"not a delivery id: {delivery_id!r}")
    for layer in ("bronze", "silver"):
        if _has_delivery(store, layer, delivery, delivery_id):
            continue
        started = time.monotonic()
        outcomes, written = [], []
        for table, df in delivery.items():

            def write(_: dict) -> Written:
                version = f"{new_version()}-{delivery_id}"
                if layer == "bronze":
                    return store.add(conform(df, table), layer, table, version)
                if table in VERSIONED_TABLES:
                    raw = conform(store.read("bronze", table), table)
                    return store.write(SILVER_BUILDERS[table](raw, as_of, loaded_at), layer, table, version)
                return store.add(SILVER_BUILDERS[table](conform(df, table), as_of, loaded_at), layer, table, version)

            _attempt(outcomes, written, table, write)
        _finish_layer(store, layer, run_id, started, outcomes, written, all_or_nothing=True)
    fact = store.current_versions("gold").get("fact_sales")
    if fact and fact.version > max(f for w in store.current_versions("silver").values() for f in w.folders):
        return False
    build_gold(spark, store, run_id)
    return True


def _reports(store: TableStore, as_of: dt.date, run_id: str) -> list[tuple]:
    started = time.monotonic()
    rows = [("report", w.table, w.rows) for w in publish_reports(store, as_of)]
    seconds = time.monotonic() - started
    store.append_audit([(run_id, layer, t, n, None, None, seconds, "OK", None, _utcnow()) for layer, t, n in rows])
    return rows


ERASURE_OUTPUT = T.StructType([*REFRESH_OUTPUT[:2], T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType())])


def erase_customers(
    spark: SparkSession, store: TableStore, requests: DataFrame, as_of: dt.date, loaded_at: dt.datetime, run_id: str
) -> DataFrame:
    """Erase the customers whose ids are in the column ``customer_id`` of ``requests`` from all layers.

    Their sales lines stay, without the customer. Every table that may name them is written anew
    from raw rows without them (see ``plans.erasure``), rejected lines included, and all layers
    switch in one commit; if any table fails, none switches. The superseded contents are then
    removed as far as this store wrote them. ``store.superseded()`` lists what earlier
    applications left, which the owner of the storage has to remove. Tables outside the store,
    such as those of streams, are not reached.

    Returns the rows of each table and report before and after. The same requests given again
    change nothing.
    """
    with _written_aside(store, erasure.erased_ids(requests)) as ids:
        with _written_aside(store, erasure.erased_keys(stored_raw(store).crm_cust_info, ids)) as keys:
            return _erase(spark, store, ids, keys, as_of, loaded_at, run_id)


@contextmanager
def _written_aside(store: TableStore, df: DataFrame) -> Iterator[DataFrame]:
    """``df`` stored for the length of the block.

    The planner then knows its size before the join, and sends a short list to the sales lines instead of moving every line.
    """
    path = f"{store.root}/_aside-{new_version()}"
    try:
        df.write.parquet(path)
        yield store.spark.read.parquet(path)
    finally:
        remove_own(store.spark, path)


def _erase(
    spark: SparkSession, store: TableStore, ids: DataFrame, keys: DataFrame, as_of: dt.date, loaded_at: dt.datetime, run_id: str
) -> DataFrame:
    """Write all layers without the customers of ``ids`` and ``keys``, and switch them in one commit."""
    before = {layer: store.current_versions(layer) for layer in LAYERS}
    steps: list[tuple[str, float, list[dict]]] = []
    new: dict[str, list[Written]] = {}

    def step(name: str, write: Callable[[], tuple[list[dict], list[Written]]]) -> None:
        started = time.monotonic()
        outcomes, new[name] = write()
        steps.append((name, started, outcomes))
        if any(o["status"] != "OK" for o in outcomes):
            for done in steps:
                _withdraw(done[2])
                _audit(store, done[0], run_id, *done[1:])
            raise RefreshFailed(name, outcomes)

    raw = erasure.without_customers(stored_raw(store), ids, keys)
    changed = tuple(raw)
    if REJECTS_TABLE in before["bronze"]:
        raw[REJECTS_TABLE] = erasure.rejects_without_customers(store.read("bronze", REJECTS_TABLE), ids, keys)
    step("bronze", lambda: _write_tables(store, "bronze", raw))
    cleaned = {t: SILVER_BUILDERS[t](_read_new(store, new["bronze"], t), as_of, loaded_at) for t in changed}
    step("silver", lambda: _write_tables(store, "silver", cleaned))
    whole = replace(stored_silver(store), **{t: _read_new(store, new["silver"], t) for t in changed})
    step("gold", lambda: _write_star(store, whole))
    star = StarSchema.from_gold(**{t: _declared(_read_new(store, new["gold"], t), t) for t in GOLD_TABLES})
    step("report", lambda: _write_tables(store, "gold", _report_marts(star, as_of)))

    store.commit([w for written in new.values() for w in written])
    for done in steps:
        _audit(store, done[0], run_id, *done[1:])
    publish_gold_views(store)
    publish_report_views(store)
    store.purge()
    before["report"] = before["gold"]
    tables = {"bronze": RAW_TABLES, "silver": tuple(CLEAN_SCHEMAS), "gold": GOLD_TABLES, "report": REPORT_VIEWS}
    after = {layer: before[layer] | {w.table: w for w in new[layer]} for layer in tables}
    rows = [(layer, t, before[layer][t].rows, after[layer][t].rows) for layer, names in tables.items() for t in names]
    return spark.createDataFrame(rows, ERASURE_OUTPUT)


def _write_tables(store: TableStore, layer: str, tables: Mapping[str, DataFrame]) -> tuple[list[dict], list[Written]]:
    """Write tables of a layer as versions that are not yet current."""
    outcomes, written = [], []
    for table, df in tables.items():
        _attempt(outcomes, written, table, lambda _: store.write(df, layer, table))
    return outcomes, written


def refresh_if_clean(
    spark: SparkSession, store: TableStore, source_dir: str, as_of: dt.date, loaded_at: dt.datetime, run_id: str
) -> bool:
    """Refresh the raw and cleaned layers, then the star schema and reports only if the gate checks pass.

    The counts of all checks are recorded for the run. When one of ``GATE_CHECKS`` flags rows, the
    star schema and the reports keep their previous contents. Returns whether they were refreshed.
    """
    load_bronze(spark, store, source_dir, run_id)
    load_silver(spark, store, as_of, loaded_at, run_id)
    flagged = run_quality_checks(store, stored_raw(store), stored_silver(store), as_of, run_id)
    if flagged.where(F.col("check_name").isin(*GATE_CHECKS) & (F.col("flagged_rows") > 0)).head(1):
        return False
    build_gold(spark, store, run_id)
    _reports(store, as_of, run_id)
    return True


def stored_rows(store: TableStore) -> DataFrame:
    """Rows that readers find now in every table of the layers and in the reports."""
    layers = {"bronze": RAW_TABLES, "silver": tuple(CLEAN_SCHEMAS), "gold": GOLD_TABLES, "report": REPORT_VIEWS}
    counts = [
        verify_load(store.read_layer("gold" if layer == "report" else layer, tables)).withColumn("layer", F.lit(layer))
        for layer, tables in layers.items()
    ]
    return reduce(DataFrame.unionByName, counts).select("layer", "table_name", "row_count")


def column_dictionary(session: SparkSession) -> DataFrame:
    """Every column of the published tables, read through their catalog names.

    Gives its place, type and number of NULLs, and the number of rows of its table; one pass over each table.
    """
    published = {"bronze": RAW_TABLES, "silver": tuple(CLEAN_SCHEMAS), "gold": (*GOLD_TABLES, *REPORT_VIEWS)}
    parts = []
    for database, tables in published.items():
        for table in tables:
            df = session.table(f"{database}.{table}")
            columns = [
                F.struct(
                    F.lit(name.lower()).alias("column_name"), F.lit(i).alias("position"), F.lit(dtype).alias("data_type"),
                    F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(name).isNull()).alias("null_count"),
                )
                for i, (name, dtype) in enumerate(df.dtypes, 1)
            ]
            parts.append(df.agg(F.array(*columns).alias("columns")).select(
                F.lit(database).alias("database_name"), F.lit(table).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)


def verify_load(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of loaded tables, repeated rows and rows with NULLs included."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t, df in tables.items()]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def run_quality_checks(store: TableStore, raw: RawTables, cleaned: SilverTables, as_of: dt.date, run_id: str) -> DataFrame:
    """Run all checks, add their counts to the quality table under the id of this run, and return them."""
    path = f"{store.root}/{QUALITY_TABLE}"
    quality_summary(raw, cleaned, as_of).withColumn("run_id", F.lit(run_id)).coalesce(1).write.mode("append").parquet(path)
    return store.spark.read.parquet(path).where(F.col("run_id") == run_id).drop("run_id")

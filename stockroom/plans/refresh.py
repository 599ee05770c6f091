"""Scheduled refresh jobs: apply pending loads to the stored dimensions, and
run the whole pipeline, or one layer, into an environment's databases."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stockroom.plans import gold, governance, silver
from stockroom.session import remove_dir
from stockroom.sources.store import TableStore, quoted

LAST_LOAD = "stockroom.last_load_ts"
LOAD = "_load"
PARTS = "stockroom.parts"
PART_ROWS = 1_000_000
TASK_ROWS = 60_000
# Rows of a load whose keys each task can hold, some 32 bytes each.
SMALL_LOAD = 2_000_000
SILVER, GOLD = "silver", "gold"
PRODUCT_DIMENSION = ("product_id string, product_name string, category string, price decimal(10,2), "
                     "supplier_id string, effective_date date, end_date date, is_current boolean, version int")


def _applied(store: TableStore, table: str) -> dict[int, int]:
    """Rows of each load that the stored dimension holds, by load time."""
    name = f"{table}_loads"
    return {r.load: r.rows for r in store.read(SILVER, name).collect()} if store.exists(SILVER, name) else {}


def part_of(key: str, parts: int) -> Column:
    """The part of a dimension that holds a key, whatever the key's type."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(parts)).cast("int")


def _cleaned_loads(raw: DataFrame, store: TableStore, table: str, clean, since: int | None) -> tuple[DataFrame, str]:
    """The loads after ``since``, cleaned in one pass and stored by load; and their folder.

    Each load then reads its own rows only, not the whole feed once more.
    """
    if since is not None:
        raw = raw.where(F.col("load_ts") > silver.load_time(since))
    rows = clean(raw).withColumn(LOAD, F.unix_micros("load_ts"))
    folder = store.new_folder(SILVER, f"{table}_pending")
    rows.repartition(LOAD, F.spark_partition_id()).write.parquet(folder)
    return store.spark.read.schema(rows.schema).parquet(folder), folder


def _refresh(raw: DataFrame | Callable[[], DataFrame], store: TableStore, table: str, key: str, whole, clean, merge,
             rebuild: bool = False, reapply_last: bool = False, arrived: DataFrame | None = None,
             part_rows: int = PART_ROWS) -> DataFrame:
    """Bring a stored dimension up to date with ``raw``, the feed's whole history.

    Loads newer than the last applied are merged one by one, each into a new
    published state. A load that arrived late, or of which more rows have
    landed, changes what followed it: the keys it holds are replayed from the
    history and all others are kept. If it is older than every load before, the
    dimension is replayed whole, since the first load marks its new keys.

    The dimension is kept in parts by key of about ``part_rows`` rows, each
    written by a task per ``TASK_ROWS`` of them. A load reads and rewrites only
    the parts that hold its keys. Several pending loads are cleaned together
    before the first is merged. ``arrived`` may give
    the rows that have landed since the last refresh; if they are all of newer
    loads, the history is not read at all. ``raw`` may be a function that opens
    the history, for one whose many folders take time to list.

    The newest applied load is published with the dimension itself, the rows
    per load after it. A run stopped between the two replays those loads.
    """
    known = store.exists(SILVER, table)
    props = store.properties(SILVER, table) if known else {}
    last = int(props[LAST_LOAD]) if LAST_LOAD in props else None
    parts = int(props.get(PARTS, 0))
    done = _applied(store, table)
    new = silver.loads_in_order(arrived) if arrived is not None and parts and last is not None else []
    if new and new[0][0] > last and not (rebuild or reapply_last):
        raw, loads = arrived, [(load, None, rows) for load, rows in done.items()] + new
    else:
        raw = raw if isinstance(raw, DataFrame) else raw()
        loads = silver.loads_in_order(raw)
    wanted = max((rows for *_, rows in loads), default=0) // part_rows + 1

    def put(df: DataFrame, touched: list[int] | None, load: int | None) -> DataFrame:
        marks = governance.annotation_properties(table) | {PARTS: str(parts)}
        if load is not None:
            marks[LAST_LOAD] = str(load)
        return store.publish_parts(SILVER, table, governance.with_column_tags(df, table), part_of(key, parts),
                                   range(parts) if touched is None else touched, whole=touched is None,
                                   comment=governance.COMMENTS.get(table), properties=marks,
                                   tasks=part_rows // TASK_ROWS + 1)

    def parts_with(keys: DataFrame) -> list[int]:
        if parts == 1:
            return [0]
        return [r[0] for r in keys.where(F.col(key).isNotNull()).select(part_of(key, parts)).distinct().collect()]

    if rebuild or not loads and not known:
        parts = wanted
        dim = put(whole(raw, None), None, loads[-1][0] if loads else None)
    else:
        dim = store.read(SILVER, table) if known else None
        late = [load for load, _, rows in loads if last is not None and load <= int(last) and done.get(load) != rows]
        if late:
            before = raw.where(F.col("load_ts") <= silver.load_time(last))
            if not parts or late[0] < min(done, default=late[0] + 1):
                parts = wanted
                dim = put(whole(before, None), None, last)
            else:
                keys = before.where(F.unix_micros("load_ts").isin(late)).select(key).distinct()
                touched = parts_with(keys)
                again = whole(before.join(keys, key, "left_semi"), loads[0][0]).select(*dim.columns)
                kept = store.read_parts(SILVER, table, touched, dim.schema).join(
                    keys.select(F.col(key).cast(dim.schema[key].dataType).alias(key)), key, "left_anti")
                dim = put(kept.select(*dim.columns).unionByName(again), touched, last)
        elif dim is not None and (not parts or wanted > 4 * parts):
            # The feed has outgrown its parts.
            parts = wanted
            dim = put(dim, None, last)
        pending = loads[-1:] if reapply_last else [x for x in loads if last is None or x[0] > last]
        cleaned, folder = _cleaned_loads(raw, store, table, clean, last) if len(pending) > 1 else (None, None)
        for load, day, count in pending:
            rows = clean(silver.load_rows(raw, load)) if cleaned is None else cleaned.where(F.col(LOAD) == load)
            if dim is None:
                parts = wanted
                dim = put(merge(None, rows, day, count), None, load)
            else:
                touched = parts_with(rows)
                own = store.read_parts(SILVER, table, touched, dim.schema)
                dim = put(merge(own, rows, day, count), touched, load)
        if folder:
            remove_dir(store.spark, folder)
    store.publish(SILVER, f"{table}_loads", store.spark.createDataFrame(pa.table(
        {"load": pa.array([load for load, *_ in loads], pa.int64()),
         "rows": pa.array([rows for *_, rows in loads], pa.int64())})).coalesce(1))
    return dim


def _publish_silver(store: TableStore, table: str, df: DataFrame, only_new: bool = False) -> DataFrame:
    put = store.create_if_absent if only_new else store.publish
    return put(SILVER, table, governance.with_column_tags(df, table),
               comment=governance.COMMENTS.get(table), properties=governance.annotation_properties(table))


def publish_clean_tables(store: TableStore, sales_raw: DataFrame, suppliers_raw: DataFrame, run_ts,
                         only_new: bool = False) -> dict[str, DataFrame]:
    """The cleaned sales and suppliers as silver tables; with ``only_new``, existing ones stay as they are."""
    cleaned = {"sales_clean": silver.clean_sales(sales_raw, run_ts),
               "suppliers_clean": silver.clean_suppliers(suppliers_raw, run_ts)}
    return {name: _publish_silver(store, name, df, only_new=only_new) for name, df in cleaned.items()}


def promote_products(source: TableStore, target: TableStore, table: str = "products_scd2") -> DataFrame:
    """The stored product dimension of one environment copied into that of another.

    The target table is declared without rows first. Columns go by name and
    take the declared types; a value that does not fit ends the run before the
    target changes.
    """
    declared = target.create_if_absent(SILVER, table, target.spark.createDataFrame([], PRODUCT_DIMENSION))
    rows = source.read(SILVER, table).to(declared.schema)
    return _publish_silver(target, table, rows)


def refresh_customers(raw: DataFrame, store: TableStore, table: str = "customers_clean",
                      rebuild: bool = False, **options) -> DataFrame:
    """The stored customer dimension after every load in ``raw``.

    A reader or a restart sees the state after some whole number of loads.
    With ``rebuild`` the dimension is built anew in one pass, whatever is
    stored. A feed without rows gives an empty dimension. ``options``: see
    :func:`_refresh`.
    """
    def merge(dim, rows, day, count):
        return silver.apply_customer_batch(dim, rows.select(*silver.CUSTOMER_DIM_COLUMNS), count <= SMALL_LOAD)

    return _refresh(raw, store, table, "customer_id", silver.customers_dimension, silver.customers_by_load, merge,
                    rebuild, **options)


def refresh_products(raw: DataFrame, store: TableStore, table: str = "products_scd2",
                     null_safe: bool = False, reapply_last: bool = False,
                     rebuild: bool = False, **options) -> DataFrame:
    """The stored product dimension with its history after every load in ``raw``.

    Each load runs on the UTC date of its ``load_ts``. With ``reapply_last``
    the newest load is applied once more (replaying a batch must change
    nothing). With ``rebuild`` the dimension is built anew in one pass.
    """
    def merge(dim, rows, day, count):
        return silver.apply_product_batch(dim, rows, day, null_safe)

    return _refresh(raw, store, table, "product_id",
                    lambda rows, first_load: silver.products_dimension(rows, null_safe),
                    lambda rows: silver.products_batch(rows, by_load=True), merge, rebuild, reapply_last, **options)


SILVER_OBJECTS = ["sales_clean", "suppliers_clean", "customers_clean", "products_scd2"]
GOLD_OBJECTS = ["sales_summary", "customer_metrics", "customer_last_purchase", "daily_kpis",
                "product_analytics", "sales_secure", "customers_masked"]
LAYERS = (SILVER, GOLD, "governance")


def customer_reports(sales: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The gold reports and views that hold rows of the customer dimension."""
    return {"customer_metrics": gold.customer_metrics(sales, customers),
            "customer_last_purchase": gold.customer_last_purchase(customers, sales),
            "customers_masked": governance.customers_masked(customers, ())}


def publish_reports(store: TableStore, reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each report as a gold table with its comment and tags."""
    return {name: store.publish(GOLD, name, df, comment=governance.COMMENTS.get(name),
                                properties=governance.annotation_properties(name)) for name, df in reports.items()}


def full_refresh(spark: SparkSession, bronze: dict[str, DataFrame], store: TableStore,
                 run_ts, layers: Iterable[str] = LAYERS, create_only: bool = False) -> DataFrame:
    """Silver, then gold, then governance; each layer can also run alone.

    Silver tables are written into ``<env>_silver``; gold reports and views
    are published into ``<env>_gold`` and read the stored silver tables, so
    running gold alone uses the last silver state. A failed step leaves
    every table written before it readable. Both dimensions are built anew
    from all loads. With ``create_only`` the cleaned sales and suppliers are created
    once and never refreshed. Returns one row per object written with its
    row count.
    """
    layers = set(layers)
    written: list[tuple[str, str, DataFrame]] = []
    run_ts = F.lit(run_ts).cast("timestamp")
    if SILVER in layers:
        cleaned = publish_clean_tables(store, bronze["sales_raw"], bronze["suppliers_raw"], run_ts, create_only)
        written += [(SILVER, name, df) for name, df in cleaned.items()]
        written.append((SILVER, "customers_clean",
                        refresh_customers(bronze["customers_raw"], store, rebuild=True)))
        written.append((SILVER, "products_scd2",
                        refresh_products(bronze["products_raw"], store, rebuild=True)))
    if GOLD in layers:
        sales = store.read(SILVER, "sales_clean")
        customers = store.read(SILVER, "customers_clean")
        products = store.read(SILVER, "products_scd2")
        suppliers = store.read(SILVER, "suppliers_clean")
        reports = customer_reports(sales, customers) | {
            "sales_summary": gold.sales_summary(sales, products),
            "daily_kpis": gold.daily_kpis(sales),
            "product_analytics": gold.product_analytics(sales, products, suppliers),
        }
        written += [(GOLD, name, df) for name, df in publish_reports(store, reports).items()]
        # The secure sales view stays a live projection of the silver table.
        written.append((GOLD, "sales_secure", store.publish_sql(
            GOLD, "sales_secure", governance.sales_secure_sql(store.name(SILVER, "sales_clean")))))
    if "governance" in layers:
        apply_annotations(store)
    rows = [(layer, name, df.count()) for layer, name, df in written]
    return spark.createDataFrame(rows, "layer string, object_name string, row_count bigint")


ANNOTATED = [(SILVER, "customers_clean"), (GOLD, "sales_summary"), (GOLD, "customer_metrics")]


def apply_annotations(store: TableStore) -> None:
    """(Re)apply comments and tags to the annotated objects that exist."""
    for layer, name in ANNOTATED:
        if not store.exists(layer, name):
            continue
        props = governance.annotation_properties(name)
        if name in governance.COMMENTS:
            props["comment"] = governance.COMMENTS[name]
        if props:
            pairs = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in sorted(props.items()))
            store.spark.sql(f"ALTER VIEW {store.name(layer, name)} SET TBLPROPERTIES ({pairs})")

"""Streams over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from stockroom.functions.money import money_sum, rounded
from stockroom.plans import refresh, silver
from stockroom.sources.store import TableStore


# Bytes of landed files in a batch of a stream that may take any number of files at once.
BATCH_BYTES = 1 << 30
# Tasks that keep the running result per date, which has a row per day only.
DATE_TASKS = 8
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


def read_arrivals(spark: SparkSession, landing: str, schema: StructType | str,
                  files_per_batch: int | None = 1) -> DataFrame:
    """A stream of the files arriving in ``landing``, oldest first.

    A batch holds ``files_per_batch`` files or, with None, files of
    ``BATCH_BYTES`` in all, so that many small files need few batches. Only the
    declared columns are kept (folder names of the landing area are not data).
    """
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (spark.readStream.schema(schema)
            .option(*limit)
            .option("latestFirst", "false")
            .parquet(landing)
            .select(*schema.fieldNames()))


def _run(writer, checkpoint: str) -> None:
    _finish(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder, exactly once per file.

    The file sink's log lists committed files; readers of ``sink`` see only
    those, so a restart never shows a batch twice.
    """
    _run(stream.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)


def ingest_sales_stream(spark, landing: str, bronze: str, checkpoint: str, schema,
                        files_per_batch: int | None = None) -> DataFrame:
    """Append arriving sales files to the bronze sales folder as they are."""
    append_stream(read_arrivals(spark, landing, schema, files_per_batch), bronze, checkpoint)
    return spark.read.parquet(bronze)


def clean_sales_stream(spark, landing: str, sink: str, checkpoint: str, schema,
                       files_per_batch: int | None = None) -> DataFrame:
    """Clean arriving sales (drop rows without a quantity) into silver.

    ``updated_at`` is the time the batch was processed.
    """
    stream = silver.clean_sales(read_arrivals(spark, landing, schema, files_per_batch),
                                F.current_timestamp())
    append_stream(stream, sink, checkpoint)
    return spark.read.parquet(sink)


def daily_revenue_stream(spark, landing: str, store: TableStore, checkpoint: str, schema,
                         files_per_batch: int | None = None, table: str = "daily_revenue") -> DataFrame:
    """Keep revenue and row counts per sale date current as files arrive.

    The running sums live in the stream's state, one row per date, so a
    late row updates its day whenever it arrives and nothing is dropped for
    lateness (the state grows with the calendar, not with the data). After
    every batch the whole small result replaces the published table.
    """
    sums = (read_arrivals(spark, landing, schema, files_per_batch)
            .where(F.col("quantity").isNotNull())
            .groupBy("sale_date")
            .agg(money_sum("sale_amount").alias("revenue"), F.count(F.lit(1)).alias("sale_rows")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish("gold", table, batch.select(
            "sale_date", rounded(F.col("revenue")).alias("revenue"), "sale_rows"),
            properties={"stockroom.batch_id": str(batch_id)})

    writer = sums.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    # A query keeps the number of tasks that the session has when it first starts.
    tasks = spark.conf.get(SHUFFLE_TASKS)
    spark.conf.set(SHUFFLE_TASKS, str(min(int(tasks), DATE_TASKS)))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(SHUFFLE_TASKS, tasks)
    _finish(query)
    return store.read("gold", table)


def _keep_current(spark, landing: str, checkpoint: str, schema, files_per_batch: int, refreshed) -> None:
    """Store each batch's rows under its number and refresh from them.

    A batch of new loads is merged without reading the rows stored before; a
    late or partly landed load, told by its time and row count, is replayed from
    all of them. So it matters neither in which order loads arrive nor in how
    many files. A batch that is repeated after a stop replaces its own rows. A
    load may come in one large file, which one task reads; its rows are dealt out
    before they are stored, so that many tasks clean and merge them.
    """
    history = checkpoint.rstrip("/") + "-history"

    def apply(batch: DataFrame, batch_id: int) -> None:
        own = f"{history}/batch={batch_id}"
        batch.hint("rebalance").write.mode("overwrite").parquet(own)
        stored = spark.read.schema(batch.schema)
        refreshed(lambda: stored.parquet(f"{history}/batch=*"), stored.parquet(own))

    _run(read_arrivals(spark, landing, schema, files_per_batch).writeStream.foreachBatch(apply), checkpoint)


def customers_cdc_stream(spark, landing: str, store: TableStore, checkpoint: str, schema,
                         files_per_batch: int = 1) -> DataFrame:
    """Keep the type 1 customer dimension current from arriving loads."""
    _keep_current(spark, landing, checkpoint, schema, files_per_batch,
                  lambda raw, arrived: refresh.refresh_customers(raw, store, arrived=arrived))
    return store.read("silver", "customers_clean")


def products_scd2_stream(spark, landing: str, store: TableStore, checkpoint: str, schema,
                         files_per_batch: int = 1) -> DataFrame:
    """Keep the type 2 product dimension current from arriving snapshots."""
    _keep_current(spark, landing, checkpoint, schema, files_per_batch,
                  lambda raw, arrived: refresh.refresh_products(raw, store, arrived=arrived))
    return store.read("silver", "products_scd2")

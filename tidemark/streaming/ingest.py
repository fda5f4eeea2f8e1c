"""Incremental jobs on Structured Streaming.

Each job reads its input table as a stream with a declared schema, keeps its
per-key result in the streaming state store, and emits changed keys in
``update`` mode to an *update log*: every micro-batch writes its changed rows to
its own folder ``batch=<id>``, overwriting it if the batch is replayed after a
failure, so a restart from the checkpoint never duplicates rows. The current
table is the latest logged row of each key (:func:`read_update_log`). Rows that
fail validation go to a quarantine log the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.json import is_one_object

DISTRICT_REPORT_SCHEMA = ("district string, state string, report_date date, deceased bigint, positive bigint, "
                          "loaded_at timestamp_ntz")
EMPLOYEE_POST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"
VEHICLE_STOP_SCHEMA = "vehicleid bigint, stops string, start timestamp_ntz, logged_at timestamp_ntz"


def stream_table(spark: SparkSession, folder: str, file_glob: str, schema: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """What ``folder`` holds under ``file_glob``, read as a stream with a declared schema.

    The pattern may match files or folders of part files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # the braces make it a pattern in any case: a stream takes a plain path for a folder
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def _log_writer(path: str):
    """A micro-batch writer that (over)writes the batch's rows to ``<path>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the compacted snapshots ``<path>/_snapshot-<id>`` (listed through Hadoop, so any store)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("_snapshot-") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("-", 1)[1]))
    return sorted(ids)


def read_update_log(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current table of an update log: each key's row from its latest batch.

    When a compacted snapshot exists, only the snapshot and the batches after
    it are read (the batch filter prunes partitions).
    """
    log = spark.read.parquet(path)
    snaps = _snapshots(spark, path)
    if snaps:
        last = snaps[-1]
        snap = spark.read.parquet(f"{path}/_snapshot-{last}").withColumn("batch", F.lit(last))
        log = snap.unionByName(log.where(F.col("batch") > last).select(*snap.columns))
    latest = F.max(F.struct(F.col("batch"), *[F.col(c) for c in columns if c not in keys])).alias("_l")
    out = log.groupBy(*keys).agg(latest)
    return out.select(*[F.col(c) if c in keys else F.col(f"_l.{c}").alias(c) for c in columns])


def compact_update_log(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> int:
    """Write the current table as ``<path>/_snapshot-<latest batch>`` and return that batch id.

    Later reads start from the snapshot; the batch folders stay in place (they
    are the stream's output and are never deleted here).
    """
    log = spark.read.parquet(path)
    last = log.agg(F.max("batch")).collect()[0][0]
    if last is None:
        return -1
    current = read_update_log(spark, path, keys, columns)
    current.write.mode("overwrite").parquet(f"{path}/_snapshot-{last}")
    return int(last)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# keyed upsert: latest load per district and day
# ---------------------------------------------------------------------------

def upsert_latest(stream: DataFrame) -> DataFrame:
    """Per (district, report_date) the report with the latest load; ties to the larger
    ``deceased``, then the larger ``positive`` (null lowest). Null counts are left out."""
    best = F.max(F.struct("loaded_at", "deceased", "positive", "state")).alias("_b")
    kept = stream.where(F.col("deceased").isNotNull())
    return kept.groupBy("district", "report_date").agg(best).select(
        "district", F.col("_b.state").alias("state"), "report_date", F.col("_b.deceased").alias("deceased"),
        F.col("_b.positive").alias("positive"), F.col("_b.loaded_at").alias("loaded_at"))


def start_district_upsert(stream: DataFrame, table: str, rejected: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the upsert of district reports into the update log at ``table``.

    Reports with a null count are set aside to ``rejected``.
    """
    side = (stream.where(F.col("deceased").isNull()).writeStream
            .foreachBatch(_log_writer(rejected)).option("checkpointLocation", f"{checkpoint}/rejected"))
    main = (upsert_latest(stream).writeStream.outputMode("update")
            .foreachBatch(_log_writer(table)).option("checkpointLocation", f"{checkpoint}/table"))
    if available_now:
        side, main = side.trigger(availableNow=True), main.trigger(availableNow=True)
    _run(side.start())
    return main.start()


DISTRICT_TABLE_COLUMNS = ["district", "state", "report_date", "deceased", "positive", "loaded_at"]


def district_upsert(spark: SparkSession, folder: str, file_glob: str, work: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Run the district upsert over every file present and return the current table."""
    stream = stream_table(spark, folder, file_glob, DISTRICT_REPORT_SCHEMA, files_per_trigger)
    _run(start_district_upsert(stream, f"{work}/table", f"{work}/rejected", f"{work}/checkpoint"))
    return read_update_log(spark, f"{work}/table", ["district", "report_date"], DISTRICT_TABLE_COLUMNS)


# ---------------------------------------------------------------------------
# employee ingestion: validation, quarantine, once per request
# ---------------------------------------------------------------------------

_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def validate_employee(posts: DataFrame) -> DataFrame:
    """Parse bodies and add ``first``, ``last``, ``pay`` and ``reason`` (null when valid).

    Valid: a JSON object with keys first, last and pay; first and last strings
    or null; pay a JSON integer, a string of ASCII digits, or null.
    """
    posts = posts.withColumn("_doc", F.try_parse_json(F.col("body")))
    doc = F.col("_doc")

    def kind(field: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(doc, f"$.{field}", "variant"))

    def present(field: str) -> Column:
        return F.try_variant_get(doc, f"$.{field}", "variant").isNotNull()

    text_ok = {f: kind(f).isin("STRING", "VOID") for f in ("first", "last")}
    pay_kind = kind("pay")
    pay_text = F.try_variant_get(doc, "$.pay", "string")
    whole = F.get_json_object("body", "$.pay").rlike("^-?[0-9]+$")
    pay = (F.when(whole & pay_kind.isin(*_INTEGER_KINDS), F.try_variant_get(doc, "$.pay", "bigint"))
           .when(whole & pay_kind.startswith("DECIMAL(") & pay_kind.endswith(",0)"), pay_text.try_cast("bigint"))
           .when((pay_kind == "STRING") & pay_text.rlike("^[0-9]+$"), pay_text.try_cast("bigint")))
    pay_ok = (pay_kind == "VOID") | pay.isNotNull()
    is_object = is_one_object(F.col("body"))
    reason = (F.when(~is_object, F.lit("not a JSON object (cut off or malformed)"))
              .when(~(present("first") & present("last") & present("pay")), F.lit("missing key"))
              .when(~(text_ok["first"] & text_ok["last"]), F.lit("first or last is not text"))
              .when(~pay_ok, F.lit("pay is not a whole number")))
    return posts.select("request_id", "received_at", "body",
                        F.try_variant_get(doc, "$.first", "string").alias("first"),
                        F.try_variant_get(doc, "$.last", "string").alias("last"),
                        pay.alias("pay"), reason.alias("reason"))


def earliest_per_request(valid: DataFrame) -> DataFrame:
    """One row per request: its earliest valid delivery."""
    first = F.min(F.struct("received_at", "first", "last", "pay")).alias("_e")
    return valid.groupBy("request_id").agg(first).select(
        "request_id", F.col("_e.first").alias("first"), F.col("_e.last").alias("last"),
        F.col("_e.pay").alias("pay"), F.col("_e.received_at").alias("received_at"))


EMPLOYEE_COLUMNS = ["request_id", "first", "last", "pay", "received_at"]


def employee_ingest(spark: SparkSession, folder: str, file_glob: str, work: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Ingest posted employee records once per request and return the employees table.

    Invalid bodies go to ``<work>/quarantine`` with request id and reason.
    """
    posts = stream_table(spark, folder, file_glob, EMPLOYEE_POST_SCHEMA, files_per_trigger)
    checked = validate_employee(posts)
    bad = (checked.where(F.col("reason").isNotNull()).select("request_id", "received_at", "body", "reason")
           .writeStream.foreachBatch(_log_writer(f"{work}/quarantine"))
           .option("checkpointLocation", f"{work}/checkpoint/quarantine").trigger(availableNow=True))
    _run(bad.start())
    good = (earliest_per_request(checked.where(F.col("reason").isNull())).writeStream.outputMode("update")
            .foreachBatch(_log_writer(f"{work}/employees"))
            .option("checkpointLocation", f"{work}/checkpoint/employees").trigger(availableNow=True))
    _run(good.start())
    return read_update_log(spark, f"{work}/employees", ["request_id"], EMPLOYEE_COLUMNS)


# ---------------------------------------------------------------------------
# per vehicle-day state with late rows
# ---------------------------------------------------------------------------

ROUTE_COLUMNS = ["vehicleid", "day", "stop_count", "first_start", "last_start"]


def daily_route_state(stream: DataFrame) -> DataFrame:
    """Per vehicle and calendar day of ``start``: stop count and first and last stop time.

    Exact repeats count once. Rows count however late they arrive, so the state
    of every vehicle-day is kept; a state store on disk suits long logs.
    """
    rows = stream.where(F.col("stops").isNotNull()).dropDuplicates(["vehicleid", "stops", "start", "logged_at"])
    return rows.groupBy("vehicleid", F.to_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("stop_count"), F.min("start").alias("first_start"), F.max("start").alias("last_start"))


def vehicle_daily_routes(spark: SparkSession, folder: str, file_glob: str, work: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the per vehicle-day table from the stop log stream and return it."""
    stream = stream_table(spark, folder, file_glob, VEHICLE_STOP_SCHEMA, files_per_trigger)
    query = (daily_route_state(stream).writeStream.outputMode("update")
             .foreachBatch(_log_writer(f"{work}/routes"))
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True))
    _run(query.start())
    return read_update_log(spark, f"{work}/routes", ["vehicleid", "day"], ROUTE_COLUMNS)

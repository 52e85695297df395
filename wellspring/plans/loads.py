"""Loading jobs: constraint checks, keyed merges and new snapshots of the stored tables.

Every load computes the final state of its batch set-based (the last delivery
or line per key wins), checks the batch before anything is written, merges it
into the table's latest snapshot and commits a new version. Loading the same
input again matches every key and changes nothing, created_at included.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from wellspring.operators.field_cleaning import clean_fields, clean_quotas
from wellspring.operators.merge import last_per_key, rows_touched, upsert
from wellspring.operators.series_cleaning import clean_series_lines, cleaning_audit
from wellspring.operators.stored_rows import (
    FIELD_KEY,
    FIELD_SOURCE,
    FIELD_STORE_COLUMNS,
    FIELD_UPDATE_COLUMNS,
    ORDER_COLUMN,
    ConstraintViolation,
    constraint_violations,
    distinct_lines,
    key_defaults,
    raise_on_violations,
    spread_lines,
    stored_shut_in,
    typed_columns,
    typed_field_rows,
    with_line_order,
)
from wellspring.plans.series_views import AMOUNT, BENCHMARK_SERIES, NATIONAL_PATTERN, PRICE_SOURCE, QUOTA_SOURCE, national_batch, price_batch, quota_batch
from wellspring.session import checkpointed, warehouse_path
from wellspring.sources.payloads import land_series_payloads
from wellspring.sources.snapshots import SnapshotTable
from wellspring.sources.tables import FIELD_REPORTS, FIELD_STORE, QUOTA_REPORTS, SERIES_PAYLOADS, SERIES_ROWS, content_state, first_available, read_reports, read_table, table_path

log = logging.getLogger(__name__)

_AUDIT = [StructField("source", StringType()), StructField("id", LongType()), StructField("created_at", TimestampNTZType())]
PRICE_SCHEMA = StructType([StructField("price_date", DateType()), StructField("price_usd", AMOUNT), *_AUDIT])
NATIONAL_SCHEMA = StructType(
    [StructField("country_code", StringType()), StructField("production_month", DateType()), StructField("production_kbd", AMOUNT), *_AUDIT]
)
QUOTA_SCHEMA = StructType(
    [
        StructField("country_code", StringType()),
        StructField("quota_month", DateType()),
        StructField("quota_kbd", AMOUNT),
        StructField("actual_kbd", AMOUNT),
        *_AUDIT,
    ]
)
TABLE_NAMES = ["brent_prices", "national_production", "opec_quotas", "production_by_field"]

# Settings for loading landed API records: the benchmark price series and the
# crude-production facets (product 53, activity 1) of each country.
API_PRICE_KEY = "PX.B1.M"
API_PRODUCTION_PATTERN = r"^([A-Z]+)/53/1$"


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def job_table(spark: SparkSession, data_dir: str, job: str, table: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{warehouse_path(spark, data_dir)}/{job}", table)


def batch_violations(batch: DataFrame, key_cols: list[str], not_null: list[str], measures: dict[str, str]) -> DataFrame:
    """(column_name, rule) counts for NOT NULL, uniqueness and decimal overflow in a series batch."""
    counts = batch.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in not_null],
        *[F.count_if(F.col(src).isNotNull() & F.col(dec).isNull()).alias(f"overflow:{dec}") for dec, src in measures.items()],
    )
    dups = batch.groupBy(*key_cols).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))
    pairs = [F.struct(F.lit(c.split(":")[1]).alias("column_name"), F.lit(c.split(":")[0]).alias("rule"), F.col(f"`{c}`").alias("n")) for c in counts.columns]
    checks = counts.select(F.explode(F.array(*pairs)).alias("v")).select("v.*")
    unique = dups.select(F.lit(",".join(key_cols)).alias("column_name"), F.lit("unique").alias("rule"), "n")
    return checks.unionByName(unique).where(F.col("n") > 0)


def _raise_counted(violations: DataFrame, table: str) -> None:
    rows = violations.collect()
    if rows:
        raise ConstraintViolation(table, [(r["column_name"], r["rule"], int(r["n"])) for r in rows])


def load_keyed(
    table: SnapshotTable,
    batch: DataFrame,
    *,
    schema: StructType,
    key_cols: list[str],
    update_cols: list[str],
    source: str,
    measures: dict[str, str],
    not_null: list[str] | None = None,
    load_ts: dt.datetime | None = None,
) -> DataFrame:
    """Check a series batch, merge it into the table's latest snapshot and commit a new one."""
    # The checks and the merge both read the batch (one row per key): clean it once.
    batch = checkpointed(batch)
    _raise_counted(batch_violations(batch, key_cols, not_null or key_cols, measures), table.name)
    target = table.read()
    if target is None:
        target = table.spark.createDataFrame([], schema)
    merged = upsert(target, batch, key_cols=key_cols, update_cols=update_cols, source=source, load_ts=load_ts or now_utc())
    table.commit(merged, note=f"load of {table.name}")
    stored = table.read()
    log.info("%s holds %d rows", table.name, stored.count())
    return stored


def load_prices(table: SnapshotTable, kept: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    return load_keyed(
        table, price_batch(kept), schema=PRICE_SCHEMA, key_cols=["price_date"], update_cols=["price_usd"],
        source=PRICE_SOURCE, measures={"price_usd": "value"}, not_null=["price_date", "price_usd"], load_ts=load_ts,
    )


def load_national(table: SnapshotTable, kept: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    return load_keyed(
        table, national_batch(kept), schema=NATIONAL_SCHEMA, key_cols=["country_code", "production_month"],
        update_cols=["production_kbd"], source=PRICE_SOURCE, measures={"production_kbd": "value"}, load_ts=load_ts,
    )


def load_quotas(table: SnapshotTable, clean: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    return load_keyed(
        table, quota_batch(clean), schema=QUOTA_SCHEMA, key_cols=["country_code", "quota_month"],
        update_cols=["quota_kbd", "actual_kbd"], source=QUOTA_SOURCE,
        measures={"quota_kbd": "_quota_source", "actual_kbd": "_actual_source"}, load_ts=load_ts,
    )


def seeded_field_table(table: SnapshotTable, store_path: str) -> SnapshotTable:
    """Register the existing stored field table as version 0, with its last load time as watermark."""
    if table.latest() is None:
        store = first_available([lambda: table.spark.read.parquet(store_path)])
        if store is None:
            from wellspring.operators.stored_rows import FIELD_STORE_SCHEMA

            table.commit(table.spark.createDataFrame([], FIELD_STORE_SCHEMA), note="empty start: no stored field table")
            return table
        watermark = store.agg(F.max("created_at").alias("w")).first()["w"]
        table.seed(store_path, watermark=watermark)
    return table


def field_winners(typed: DataFrame) -> DataFrame:
    """The stored-form row of the largest line_id per (production_month, field_name)."""
    cols = [*FIELD_KEY, *FIELD_UPDATE_COLUMNS, "line_id"]
    return last_per_key(typed.select(*cols), FIELD_KEY, "line_id")


def change_fields(
    table: SnapshotTable,
    winners: DataFrame,
    load_ts: dt.datetime,
    *,
    by_line: bool = False,
    watermark: dt.datetime | None = None,
    stream_batch: int | None = None,
    note: str | None = None,
) -> DataFrame:
    """Upsert field winners: the loaded columns replace stored ones and shut-in is recomputed. Returns the changed rows.

    Only the stored months that the batch touches are read, and only changed and new rows are written. With ``by_line``
    the table keeps the line of each row, and only a later line replaces it, so the order of batches doesn't matter.
    """
    if by_line:
        target, winners, order = with_line_order(table.read()), winners.withColumnRenamed("line_id", ORDER_COLUMN), ORDER_COLUMN
    else:
        target, winners, order = table.read(), winners.drop("line_id"), None
    winners = checkpointed(winners)
    changed = upsert(
        rows_touched(target, winners, "production_month"),
        winners,
        key_cols=FIELD_KEY,
        update_cols=FIELD_UPDATE_COLUMNS,
        source=FIELD_SOURCE,
        load_ts=load_ts,
        derived={"shut_in_kbd": lambda: stored_shut_in(F.col("nameplate_kbd"), F.col("production_kbd"))},
        order_col=order,
        base_id=table.largest("id"),
        only_changes=True,
    )
    table.change(changed, FIELD_KEY, watermark=watermark, stream_batch=stream_batch, note=note)
    return changed


def load_fields(table: SnapshotTable, clean: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Constraint check, then upsert, as one unit: any violation raises and nothing is written.

    ``clean`` may hold copies of a line. The batch is not stored between the two steps: a refused one is parsed once and
    written nowhere, and of an accepted one only the last line per key is written.
    """
    typed = typed_columns(clean)
    raise_on_violations(constraint_violations(typed), table.name)
    change_fields(table, field_winners(typed), load_ts or now_utc(), watermark=table.latest().watermark, note="field load")
    return table.read()


# --- runners over a data folder ----------------------------------------------------------


def _price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept lines of the benchmark price; the filter reaches the scan."""
    return clean_series_lines(read_table(spark, data_dir, SERIES_ROWS).where(F.col("series_id") == BENCHMARK_SERIES)).kept


def _national_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept lines of every country's production. Files hold one series, so the others need no cleaning."""
    return clean_series_lines(read_table(spark, data_dir, SERIES_ROWS).where(F.col("series_id").rlike(NATIONAL_PATTERN))).kept


def run_load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_prices(job_table(spark, data_dir, "load_prices", "brent_prices"), _price_lines(spark, data_dir))


def run_load_national(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_national(job_table(spark, data_dir, "load_national", "national_production"), _national_lines(spark, data_dir))


def run_load_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_quotas(job_table(spark, data_dir, "load_quotas", "opec_quotas"), clean_quotas(read_reports(spark, data_dir, QUOTA_REPORTS)))


def field_table(spark: SparkSession, data_dir: str, job: str) -> SnapshotTable:
    """The job's field table, started from the stored field table and anew whenever that changes."""
    store = table_path(data_dir, FIELD_STORE)
    return seeded_field_table(job_table(spark, data_dir, job, f"production_by_field/{content_state(spark, store)}"), store)


def run_load_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored field table after the load; unchanged when the batch breaks a constraint."""
    table = field_table(spark, data_dir, "load_fields")
    try:
        return load_fields(table, clean_fields(spread_lines(read_reports(spark, data_dir, FIELD_REPORTS))))
    except ConstraintViolation as refused:
        log.warning("%s", refused)
        return table.read()


def run_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four datasets independently and report each stored table's row count."""
    job = "load_all"
    tables = {name: job_table(spark, data_dir, job, name) for name in TABLE_NAMES}
    tables["production_by_field"] = field_table(spark, data_dir, job)
    steps = [
        ("brent_prices", lambda: load_prices(tables["brent_prices"], _price_lines(spark, data_dir))),
        ("national_production", lambda: load_national(tables["national_production"], _national_lines(spark, data_dir))),
        ("opec_quotas", lambda: load_quotas(tables["opec_quotas"], clean_quotas(read_reports(spark, data_dir, QUOTA_REPORTS)))),
        ("production_by_field", lambda: load_fields(tables["production_by_field"], clean_fields(spread_lines(read_reports(spark, data_dir, FIELD_REPORTS))))),
    ]
    inputs = {"brent_prices": SERIES_ROWS, "national_production": SERIES_ROWS, "opec_quotas": QUOTA_REPORTS, "production_by_field": FIELD_REPORTS}
    for name, step in steps:
        if first_available([lambda t=inputs[name]: read_table(spark, data_dir, t)]) is None:
            log.warning("skipping %s: its input is absent", name)
            continue
        try:
            step()
        except ConstraintViolation as refused:
            log.warning("%s", refused)
        except Exception:  # whatever breaks one load, the others still run and all tables are counted
            log.exception("load of %s failed", name)
    counts = []
    for name in TABLE_NAMES:
        current = tables[name].read()
        if current is None:
            counts.append(spark.createDataFrame([(name, 0)], "table_name string, row_count bigint"))
        else:
            counts.append(current.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_upsert_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the typed batch into the stored field table (no constraint gate)."""
    table = field_table(spark, data_dir, "upsert_fields")
    typed = typed_columns(clean_fields(distinct_lines(read_reports(spark, data_dir, FIELD_REPORTS))))
    change_fields(table, field_winners(typed), now_utc(), watermark=table.latest().watermark, note="upsert")
    return table.read()


INSERT_DEFAULTS_LOAD_TS = dt.datetime(2027, 1, 1)


def run_insert_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_fields(distinct_lines(read_reports(spark, data_dir, FIELD_REPORTS)))
    return key_defaults(clean, read_table(spark, data_dir, FIELD_STORE), INSERT_DEFAULTS_LOAD_TS)


def incremental_field_load(table: SnapshotTable, reports: DataFrame, quarantine: SnapshotTable, load_ts: dt.datetime | None = None) -> DataFrame:
    """Apply only the report lines received after the table's watermark.

    Flagged lines go to the quarantine table; the rest are upserted with the
    largest line_id winning. The new watermark (the latest arrival applied, but
    never later than the load itself) is recorded in the same commit as the new
    snapshot, so it only moves after the write succeeds. A line dated in the future
    is thus read again by later loads, which changes nothing: the table keeps the line
    that each row comes from, and only a later line replaces it.
    """
    load_ts = load_ts or now_utc()
    commit = table.latest()
    watermark = commit.watermark
    # The watermark filter reaches the Parquet scan; only the new lines are parsed.
    lines = reports if watermark is None else reports.where(F.col("received_at") > F.lit(str(watermark)).cast("timestamp_ntz"))
    arrived = lines.agg(F.max("received_at").alias("w")).first()["w"]
    if arrived is None:
        return table.read().select(*FIELD_STORE_COLUMNS)
    arrived = min(arrived, load_ts)
    typed = checkpointed(typed_columns(clean_fields(distinct_lines(lines))))
    flagged = constraint_violations(typed)
    quarantine.append(flagged, watermark=arrived, note="flagged report lines")
    accepted = typed.join(flagged.select("line_id").distinct(), "line_id", "left_anti")
    change_fields(table, field_winners(accepted), load_ts, by_line=True, watermark=arrived, note="incremental field load")
    return table.read().select(*FIELD_STORE_COLUMNS)


def run_incremental_field_load(spark: SparkSession, data_dir: str) -> DataFrame:
    table = field_table(spark, data_dir, "incremental_field_load")
    quarantine = job_table(spark, data_dir, "incremental_field_load", "field_quarantine")
    return incremental_field_load(table, read_table(spark, data_dir, FIELD_REPORTS), quarantine)


def api_series_lines(landed: DataFrame) -> DataFrame:
    """Landed records of the price key and each country's crude-production key, as raw series lines."""
    country = F.regexp_extract("request_key", API_PRODUCTION_PATTERN, 1)
    selected = landed.where((F.col("request_key") == API_PRICE_KEY) | F.col("request_key").rlike(API_PRODUCTION_PATTERN))
    return selected.select(
        F.col("request_key").alias("file_name"),
        F.when(F.col("request_key") == API_PRICE_KEY, F.lit(API_PRICE_KEY)).otherwise(F.concat(F.lit("PR."), country, F.lit(".M"))).alias("series_id"),
        F.col("record_index").alias("line_id"),
        "period",
        "value",
        F.when(F.col("request_key") == API_PRICE_KEY, F.lit(API_PRICE_KEY)).otherwise(country).alias("series_key"),
    )


def api_series_to_store(spark: SparkSession, data_dir: str, job: str = "api_series_to_store") -> DataFrame:
    """Clean the landed price and production series, store them by month and report the audit."""
    landed = land_series_payloads(read_table(spark, data_dir, SERIES_PAYLOADS), keep_order=True)
    lines = checkpointed(api_series_lines(landed))
    keys = lines.select("file_name", "series_key").distinct()
    cleaned = clean_series_lines(lines.drop("series_key"))
    # The stored rows feed both loads and the result: parse the payloads once.
    stored = checkpointed(cleaned.kept.join(keys, "file_name").select(
        "series_key", F.col("period").alias("month"), F.col("value").try_cast(AMOUNT).alias("value"), F.lit(PRICE_SOURCE).alias("source")
    ))
    job_table(spark, data_dir, job, "series_audit").commit(cleaning_audit(cleaned), note="cleaning audit per series")
    prices = stored.where(F.col("series_key") == API_PRICE_KEY).select(F.col("month").alias("price_date"), F.col("value").alias("price_usd"), F.lit(None).alias("value"))
    national = stored.where(F.col("series_key") != API_PRICE_KEY).select(
        F.col("series_key").alias("country_code"), F.col("month").alias("production_month"), F.col("value").alias("production_kbd")
    )
    load_keyed(job_table(spark, data_dir, job, "brent_prices"), prices.drop("value"), schema=PRICE_SCHEMA, key_cols=["price_date"],
               update_cols=["price_usd"], source=PRICE_SOURCE, measures={}, not_null=["price_date", "price_usd"])
    load_keyed(job_table(spark, data_dir, job, "national_production"), national, schema=NATIONAL_SCHEMA,
               key_cols=["country_code", "production_month"], update_cols=["production_kbd"], source=PRICE_SOURCE, measures={})
    return stored


def run_api_series_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_series_to_store(spark, data_dir)

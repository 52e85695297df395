"""Stored form of field rows: decimal typing, derived shut-in and table constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType, DateType

from wellspring.functions.numeric import to_decimal

MEASURE = DecimalType(10, 3)

FIELD_STORE_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("production_month", DateType(), False),
        StructField("field_name", StringType(), False),
        StructField("operator", StringType(), True),
        StructField("crude_grade", StringType(), True),
        StructField("production_kbd", MEASURE, True),
        StructField("nameplate_kbd", MEASURE, True),
        StructField("shut_in_kbd", MEASURE, True),
        StructField("shut_in_reason", StringType(), True),
        StructField("source", StringType(), True),
        StructField("created_at", TimestampNTZType(), True),
    ]
)
FIELD_STORE_COLUMNS = [f.name for f in FIELD_STORE_SCHEMA.fields]
FIELD_KEY = ["production_month", "field_name"]
FIELD_UPDATE_COLUMNS = ["operator", "crude_grade", "production_kbd", "nameplate_kbd", "shut_in_reason"]
FIELD_SOURCE = "NUPRC"

# Text length limits of the stored field table, in characters.
TEXT_LIMITS = {"field_name": 100, "operator": 100, "crude_grade": 50, "shut_in_reason": 200}
MEASURE_COLUMNS = ["production_kbd", "nameplate_kbd", "shut_in_kbd"]
NOT_NULL_COLUMNS = ["production_month", "field_name"]


def stored_shut_in(nameplate: Column, production: Column) -> Column:
    """Offline capacity as the table derives it: NULL without a nameplate, 0 without production."""
    return F.when(
        nameplate.isNotNull(),
        F.when(production.isNull(), F.lit(0).cast(MEASURE)).otherwise(
            F.greatest(nameplate - production, F.lit(0)).try_cast(MEASURE)
        ),
    )


def spread_lines(reports: DataFrame) -> DataFrame:
    """Raw report lines, copies included, in parts of bounded size.

    Parsing costs far more than reading. A scan may put many small files, or one large row group, into a single task.
    """
    return reports.repartition("line_id")


def distinct_lines(reports: DataFrame) -> DataFrame:
    """Raw report lines without the copies of a line, which are equal in every column.

    Copies are few, so they are only looked for where the lines have been spread to; the parsing that follows is spread too.
    """
    return spread_lines(reports).dropDuplicates(["line_id"])


def typed_field_rows(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean field rows in stored types, one row per line_id; ``line_id`` is kept for ordering, and so are the columns named in ``keep``."""
    return typed_columns(clean.dropDuplicates(["line_id"]), keep)


def typed_columns(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean field rows in stored types, copies of a line included."""
    production = to_decimal("production_kbd", 10, 3)
    nameplate = to_decimal("nameplate_kbd", 10, 3)
    return (
        clean.select(
            "line_id",
            *keep,
            "production_month",
            "field_name",
            "operator",
            "crude_grade",
            production.alias("production_kbd"),
            nameplate.alias("nameplate_kbd"),
            stored_shut_in(nameplate, production).alias("shut_in_kbd"),
            F.when(F.col("shut_in_reason") != "", F.col("shut_in_reason")).alias("shut_in_reason"),
            F.col("production_kbd").alias("_production_source"),
            F.col("nameplate_kbd").alias("_nameplate_source"),
        )
    )


def typed_tables(clean: DataFrame) -> DataFrame:
    """The stored-form columns of the clean rows, without the source measures; copies of a line included."""
    return typed_columns(clean).drop("_production_source", "_nameplate_source")


def shut_in_both(clean: DataFrame) -> DataFrame:
    """Per line: shut-in as staged (NULL if either input is NULL) and as stored, on 3-place decimals; copies of a line included."""
    production = to_decimal("production_kbd", 10, 3)
    nameplate = to_decimal("nameplate_kbd", 10, 3)
    staged = F.when(nameplate.isNotNull() & production.isNotNull(), F.greatest(nameplate - production, F.lit(0)).try_cast(MEASURE))
    return clean.select(
        "line_id", staged.alias("shut_in_staged"), stored_shut_in(nameplate, production).alias("shut_in_stored")
    )


def constraint_violations(typed: DataFrame) -> DataFrame:
    """Every (line_id, column_name, rule) that breaks a stored-table constraint.

    ``typed`` comes from :func:`typed_field_rows`, which keeps the source measures
    so a value too large for its decimal column is reported rather than lost.
    A key repeated in the batch is not a violation: the last line wins.
    """

    def hit(column: str, rule: str, condition: Column) -> Column:
        return F.when(condition, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))

    source_shut = F.when(
        F.col("_nameplate_source").isNotNull(),
        F.greatest(F.col("_nameplate_source") - F.coalesce(F.col("_production_source"), F.lit(0.0)), F.lit(0.0)),
    )
    sources = {"production_kbd": F.col("_production_source"), "nameplate_kbd": F.col("_nameplate_source"), "shut_in_kbd": source_shut}
    checks = [hit(c, "not_null", F.col(c).isNull()) for c in NOT_NULL_COLUMNS]
    checks += [hit(c, "too_long", F.char_length(c) > n) for c, n in TEXT_LIMITS.items()]
    checks += [hit(c, "overflow", sources[c].isNotNull() & sources[c].try_cast(MEASURE).isNull()) for c in MEASURE_COLUMNS]
    return (
        typed.select("line_id", F.explode(F.array(*checks)).alias("v"))
        .where(F.col("v").isNotNull())
        .select("line_id", "v.column_name", "v.rule")
        .distinct()
    )


class ConstraintViolation(Exception):
    """A batch breaks the stored table's constraints; nothing was written."""

    def __init__(self, table: str, summary: list[tuple[str, str, int]]):
        self.table = table
        self.summary = summary
        parts = ", ".join(f"{column} {rule} x{count}" for column, rule, count in summary)
        super().__init__(f"load of {table} refused: {parts}")


def raise_on_violations(violations: DataFrame, table: str) -> None:
    """Raise :class:`ConstraintViolation` naming each broken (column, rule) and its count."""
    summary = violations.groupBy("column_name", "rule").agg(F.count(F.lit(1)).alias("n")).orderBy("column_name", "rule").collect()
    if summary:
        raise ConstraintViolation(table, [(r["column_name"], r["rule"], int(r["n"])) for r in summary])


def key_defaults(batch_keys: DataFrame, store: DataFrame, load_ts, source: str = FIELD_SOURCE) -> DataFrame:
    """id, created_at and source for each batch key: kept when stored, new otherwise."""
    from wellspring.operators.ids import assign_dense_ids, max_id
    from wellspring.session import checkpointed

    stored = store.select(*FIELD_KEY, "id", "created_at", F.lit(False).alias("is_new"))
    # Matched and new keys come from this join: written once, so that the batch is cleaned a single time.
    keys = checkpointed(batch_keys.select(*FIELD_KEY).distinct().join(stored, FIELD_KEY, "left"))
    matched = keys.where(~F.col("is_new"))
    fresh = keys.where(F.col("is_new").isNull()).select(*FIELD_KEY)
    fresh = assign_dense_ids(fresh, FIELD_KEY, max_id(store)).withColumn("created_at", F.lit(str(load_ts)).cast("timestamp_ntz"))
    fresh = fresh.withColumn("is_new", F.lit(True))
    cols = [*FIELD_KEY, "is_new", "id", "created_at"]
    return matched.select(*cols).unionByName(fresh.select(*cols)).withColumn("source", F.lit(source))


ORDER_COLUMN = "last_line_id"


def with_line_order(store: DataFrame) -> DataFrame:
    """Stored rows with the report line that each comes from; one without a line is older than any line."""
    if ORDER_COLUMN in store.columns:
        return store
    return store.withColumn(ORDER_COLUMN, F.lit(None).cast("long"))

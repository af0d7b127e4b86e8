"""Data-quality checks, suites, gates, failure capture and freshness.

A check is a row predicate that marks failing rows plus a predicate that
marks the rows it evaluates.  A suite evaluates all its row checks in one
aggregate pass (optionally per group, such as a load slot); a uniqueness
check first pre-aggregates per key, which collapses repeated keys map-side.
Only one-row-per-check results come out, never the checked rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.config import MERCHANT_CATEGORIES, RISK_TIERS, SEGMENTS
from txnrisk.functions import clean_code
from txnrisk.operators.merge import replace_table


@dataclass(frozen=True)
class Check:
    """One named check.

    ``kind`` is the check type (``not_null``, ``unique``, ``between``,
    ``in_set``, ``length``, ``row_age``, ``row_count`` or ``expression``).
    ``failed`` marks failing rows, ``evaluated`` the rows the check looks
    at.  ``unique`` and ``row_count`` are evaluated specially.
    """

    kind: str
    column: str
    failed: Column | None = None
    evaluated: Column | None = None
    at_least: int | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}"


def not_null(column: str) -> Check:
    return Check("not_null", column, F.col(column).isNull(), F.lit(True))


def unique(column: str) -> Check:
    """Every row of a repeated non-NULL value fails."""
    return Check("unique", column, None, F.col(column).isNotNull())


def between(column: str, low, high) -> Check:
    c = F.col(column)
    return Check("between", column, c.isNotNull() & ~c.between(low, high), c.isNotNull())


def in_set(column: str, values: Sequence[str], kind: str = "in_set") -> Check:
    c = F.col(column)
    return Check(kind, column, c.isNotNull() & ~c.isin(*values), c.isNotNull())


def length(column: str, n: int = 2) -> Check:
    c = F.col(column)
    return Check("length", column, c.isNotNull() & (F.length(c) != n), c.isNotNull())


def row_age(column: str, now: Column, max_age: str = "2 hours") -> Check:
    c = F.col(column)
    return Check("row_age", column, c.isNotNull() & (c < now - F.expr(f"INTERVAL {max_age}")), c.isNotNull())


def row_count(at_least: int = 100) -> Check:
    return Check("row_count", "*", None, F.lit(True), at_least)


def expression(column: str, predicate: Column, kind: str = "expression") -> Check:
    """A predicate that must hold on every row where it is not NULL."""
    return Check(kind, column, F.coalesce(~predicate, F.lit(False)), predicate.isNotNull())


def bronze_suite(now: Column) -> list[Check]:
    """The 11 checks a Bronze batch must pass before it is loaded."""
    return [
        not_null("transaction_id"),
        not_null("customer_id"),
        not_null("amount"),
        not_null("transaction_ts"),
        unique("transaction_id"),
        between("amount", 0.01, 1_000_000),
        in_set("merchant_category", MERCHANT_CATEGORIES),
        length("merchant_country", 2),
        between("fraud_score", 0, 100),
        row_age("ingested_at", now, "2 hours"),
        row_count(100),
    ]


def _sum_long(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def run_checks(
    df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = (), suite_row: bool = False
) -> DataFrame:
    """Evaluate checks and return ``group..., check, column, evaluated_rows, failed_rows, success``.

    With ``suite_row`` an extra row ``suite, *`` counts the checks that failed
    (``evaluated_rows`` is the number of checks).
    """
    groups = list(group_by)
    uniq = [c for c in checks if c.kind == "unique"]
    if len(uniq) > 1:
        raise ValueError("a suite pass supports one uniqueness check; split the suite")
    row_checks = [c for c in checks if c.failed is not None]
    parts: list[Column] = []
    for i, c in enumerate(row_checks):
        parts += [c.failed.cast("long").alias(f"_f{i}"), c.evaluated.cast("long").alias(f"_e{i}")]
    if uniq:
        key = uniq[0].column
        per_key = df.select(*groups, key, *parts).groupBy(*groups, key).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.sum(f"_f{i}").alias(f"_f{i}") for i in range(len(row_checks))],
            *[F.sum(f"_e{i}").alias(f"_e{i}") for i in range(len(row_checks))],
        )
        totals = per_key.groupBy(*groups).agg(
            _sum_long(F.col("_n")).alias("_rows"),
            *[_sum_long(F.col(f"_f{i}")).alias(f"_f{i}") for i in range(len(row_checks))],
            *[_sum_long(F.col(f"_e{i}")).alias(f"_e{i}") for i in range(len(row_checks))],
            _sum_long(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))).alias("_uf"),
            _sum_long(F.when(F.col(key).isNotNull(), F.col("_n"))).alias("_ue"),
        )
    else:
        rows = df.select(*groups, *parts)
        totals = rows.groupBy(*groups).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[_sum_long(F.col(f"_f{i}")).alias(f"_f{i}") for i in range(len(row_checks))],
            *[_sum_long(F.col(f"_e{i}")).alias(f"_e{i}") for i in range(len(row_checks))],
        )
    entries = []
    idx = {id(c): i for i, c in enumerate(row_checks)}
    for c in checks:
        if c.kind == "unique":
            ev, fl, ok = F.col("_ue"), F.col("_uf"), F.col("_uf") == 0
        elif c.kind == "row_count":
            ev, fl, ok = F.col("_rows"), F.lit(0).cast("long"), F.col("_rows") >= c.at_least
        else:
            i = idx[id(c)]
            ev, fl = F.col(f"_e{i}"), F.col(f"_f{i}")
            ok = fl == 0
        entries.append(
            F.struct(
                F.lit(c.kind).alias("check"),
                F.lit(c.column).alias("column"),
                ev.cast("long").alias("evaluated_rows"),
                fl.cast("long").alias("failed_rows"),
                ok.alias("success"),
            )
        )
    if suite_row:
        failed_checks = sum((~e["success"]).cast("long") for e in entries)
        entries.append(
            F.struct(
                F.lit("suite").alias("check"),
                F.lit("*").alias("column"),
                F.lit(len(checks)).cast("long").alias("evaluated_rows"),
                failed_checks.cast("long").alias("failed_rows"),
                (failed_checks == 0).alias("success"),
            )
        )
    return totals.select(*groups, F.inline(F.array(*entries)))


def latest_batch(df: DataFrame, column: str = "ingested_at", lookback: str = "15 minutes") -> tuple[DataFrame, Column]:
    """Rows with ``column >= max(column) - lookback`` and the scalar ``max`` as ``now``."""
    now = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) >= now - F.expr(f"INTERVAL {lookback}")), now


def filter_recent(df: DataFrame, now: datetime | Column, lookback: str = "15 minutes", column: str = "ingested_at") -> DataFrame:
    """Rows ingested within ``lookback`` of ``now``."""
    n = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return df.where(F.col(column) >= n - F.expr(f"INTERVAL {lookback}"))


def run_bronze_suite(bronze: DataFrame, now: datetime | Column | None = None, lookback: str = "15 minutes") -> DataFrame:
    """Run the 11-check suite on the latest Bronze batch, plus the overall verdict row."""
    if now is None:
        batch, n = latest_batch(bronze, "ingested_at", lookback)
    else:
        n = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
        batch = filter_recent(bronze, n, lookback)
    return run_checks(batch, bronze_suite(n), suite_row=True)


def gate_slots(bronze: DataFrame, slot: str = "30 minutes", column: str = "ingested_at") -> DataFrame:
    """Gate each epoch-aligned slot of arrivals with the Bronze suite.

    Returns one row per slot holding rows: ``load_start, rows,
    checks_failed, admitted``.  Each slot is checked on exactly its own rows
    with ``now`` at the slot's end.
    """
    slot_col = F.window(column, slot).start.alias("load_start")
    with_slot = bronze.select("*", slot_col)
    now = F.col("load_start") + F.expr(f"INTERVAL {slot}")
    results = run_checks(with_slot, bronze_suite(now), group_by=["load_start"], suite_row=False)
    return results.groupBy("load_start").agg(
        F.max(F.when(F.col("check") == "row_count", F.col("evaluated_rows"))).alias("rows"),
        F.count_if(~F.col("success")).cast("int").alias("checks_failed"),
    ).select("load_start", "rows", "checks_failed", (F.col("checks_failed") == 0).alias("admitted"))


def admitted_rows(bronze: DataFrame, verdicts: DataFrame, slot: str = "30 minutes", column: str = "ingested_at") -> DataFrame:
    """The Bronze rows of admitted slots; held slots stay out."""
    ok = verdicts.where("admitted").select("load_start")
    return bronze.withColumn("load_start", F.window(column, slot).start).join(ok, "load_start", "left_semi").drop("load_start")


def held_rows(bronze: DataFrame, verdicts: DataFrame, slot: str = "30 minutes", column: str = "ingested_at") -> DataFrame:
    """The Bronze rows of held slots with their ``load_start`` and the ``faults`` of each row.

    Categories and countries are cleaned as Silver does before they are checked; too few
    rows in a load are no row's fault.
    """
    held = verdicts.where("NOT admitted").select("load_start")
    rows = bronze.withColumn("load_start", F.window(column, slot).start).join(held, "load_start")
    rows = rows.withColumns({c: clean_code(c) for c in ("merchant_category", "merchant_country")})
    checks = [c for c in bronze_suite(F.lit(None).cast("timestamp")) if c.kind in ("not_null", "between", "in_set", "length")]
    return rows.withColumn("faults", F.array_compact(F.array(*[F.when(c.failed, F.lit(c.name)) for c in checks])))


def failing_rows(
    df: DataFrame, checks: Sequence[Check], label: str = "failed_check", keep: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows
) -> DataFrame:
    """One row per failing row and failed check, the check named ``<check>:<column>``.

    A uniqueness check marks every row of a repeated key: the repeated keys
    are found with an aggregate and joined back.  ``keep`` may store them
    first: adaptive execution splits a hot key only in a join of stored rows.
    """
    cols = df.columns
    names = []
    base = df
    for c in checks:
        if c.kind == "unique":
            dups = keep(df.where(F.col(c.column).isNotNull()).groupBy(c.column).count().where("count > 1"), c.column)
            flag = f"_dup_{c.column}"
            base = base.join(dups.select(c.column, F.lit(True).alias(flag)), c.column, "left")
            names.append(F.when(F.col(flag), F.lit(c.name)))
        elif c.failed is not None:
            names.append(F.when(c.failed, F.lit(c.name)))
    failed = F.array_compact(F.array(*names))
    return base.select(*cols, F.explode(failed).alias(label))


def store_failures(df: DataFrame, checks: Sequence[Check], path: str, label: str = "failed_check") -> DataFrame:
    """Write the failing rows partitioned by check and return them as stored."""
    def keep(repeated: DataFrame, column: str) -> DataFrame:
        place = f"{path}-repeated-{column}"
        repeated.write.mode("overwrite").parquet(place)
        return df.sparkSession.read.schema(repeated.schema).parquet(place)

    rows = failing_rows(df, checks, label, keep)
    rows.write.mode("overwrite").partitionBy(label).parquet(path)
    schema = T.StructType([f for f in rows.schema.fields if f.name != label] + [T.StructField(label, T.StringType())])
    return df.sparkSession.read.schema(schema).option("basePath", path).parquet(path).select(*rows.columns)


def model_tests() -> dict[str, list[Check]]:
    """The 32 column tests of the four layers."""
    score_ok = F.col("fraud_score").between(0, 100)
    return {
        "bronze": [
            not_null("transaction_id"),
            not_null("customer_id"),
            not_null("amount"),
            unique("transaction_id"),
            expression("amount", F.col("amount") > 0),
        ],
        "silver": [
            not_null("transaction_id"),
            not_null("customer_id"),
            not_null("amount_usd"),
            not_null("merchant_country_code"),
            not_null("merchant_category"),
            not_null("fraud_score"),
            unique("transaction_id"),
            expression("amount_usd", F.col("amount_usd") > 0),
            expression("merchant_country_code", F.length("merchant_country_code") == 2),
            expression("fraud_score", score_ok),
            in_set("merchant_category", MERCHANT_CATEGORIES, "accepted"),
        ],
        "fact": [
            not_null("transaction_id"),
            not_null("customer_id"),
            not_null("fraud_score"),
            not_null("transaction_ts"),
            not_null("amount_usd"),
            unique("transaction_id"),
            expression("fraud_score", score_ok),
            expression("amount_usd", F.col("amount_usd") > 0),
        ],
        "dimension": [
            not_null("customer_sk"),
            not_null("customer_id"),
            not_null("risk_tier"),
            not_null("customer_segment"),
            not_null("is_current"),
            unique("customer_sk"),
            in_set("risk_tier", RISK_TIERS, "accepted"),
            in_set("customer_segment", SEGMENTS, "accepted"),
        ],
    }


def run_model_tests(tables: dict[str, DataFrame], tests: dict[str, list[Check]] | None = None) -> DataFrame:
    """Run each table's tests and report ``table_name, check, column, failed_rows, success``."""
    tests = tests or model_tests()
    out = None
    for name, df in tables.items():
        res = run_checks(df, tests[name]).select(
            F.lit(name).alias("table_name"), "check", "column", "failed_rows", "success"
        )
        out = res if out is None else out.unionByName(res)
    return out


def source_freshness(
    bronze: DataFrame, now: datetime | Column, warn_minutes: float = 30, error_minutes: float = 60, column: str = "ingested_at"
) -> DataFrame:
    """Age of the newest row against warn and error limits; an empty table is an error."""
    n = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    latest = bronze.agg(F.max(column).alias("max_loaded_at"))
    age = (F.unix_micros(n) - F.unix_micros("max_loaded_at")) / F.lit(60_000_000.0)
    return latest.select(
        "max_loaded_at",
        age.alias("age_minutes"),
        F.when(age <= warn_minutes, "pass").when(age <= error_minutes, "warn").otherwise("error").alias("status"),
    )


def gold_freshness(fact: DataFrame, check_time: datetime | Column, sla_minutes: int = 60) -> DataFrame:
    """Whether the fact table's newest refresh is older than the SLA (or the table is empty)."""
    from txnrisk.functions import lag_minutes

    n = check_time if isinstance(check_time, Column) else F.lit(check_time).cast("timestamp")
    latest = fact.agg(F.max("mart_updated_at").alias("max_mart_updated_at"))
    lag = lag_minutes(F.col("max_mart_updated_at"), n)
    return latest.select(
        "max_mart_updated_at",
        lag.alias("lag_minutes"),
        F.coalesce(lag > sla_minutes, F.lit(True)).alias("breached"),
    )


def schema_mismatches(actual: T.StructType, expected: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """List ``(column, expected_type, actual_type, problem)`` for every mismatch.

    Names compare case-insensitively and order does not matter.
    """
    exp = {f.name.lower(): f for f in expected.fields}
    act = {f.name.lower(): f for f in actual.fields}
    out = []
    for k, f in exp.items():
        if k not in act:
            out.append((f.name, f.dataType.simpleString(), None, "missing"))
        elif act[k].dataType.simpleString() != f.dataType.simpleString():
            out.append((f.name, f.dataType.simpleString(), act[k].dataType.simpleString(), "type"))
    for k, f in act.items():
        if k not in exp:
            out.append((f.name, None, f.dataType.simpleString(), "extra"))
    return out


MISMATCH_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)


def check_schema_contract(spark: SparkSession, df: DataFrame, expected: T.StructType) -> DataFrame:
    """Mismatches between a table's schema and its contract, as a DataFrame."""
    return spark.createDataFrame(schema_mismatches(df.schema, expected), MISMATCH_SCHEMA)


class ContractViolation(ValueError):
    """Raised when a table does not match its declared contract; ``problems`` lists the columns at fault."""

    def __init__(self, message: str, problems: Sequence[tuple]) -> None:
        super().__init__(f"{message}: {problems}")
        self.problems = list(problems)


def enforce_contract(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Return ``df`` in contract order and types, or refuse it on any mismatch."""
    problems = schema_mismatches(df.schema, expected)
    if problems:
        raise ContractViolation("schema does not match its contract", problems)
    return df.select(*[F.col(f.name) for f in expected.fields])


def publish_model(spark: SparkSession, path: str, build: DataFrame, expected: T.StructType) -> DataFrame:
    """Replace the model stored at ``path`` with ``build`` only if that keeps its contract.

    Returns the mismatches by column; with any, nothing stored changes.
    """
    mismatches = check_schema_contract(spark, build, expected)
    if mismatches.isEmpty():
        replace_table(spark, path, build.select(*[F.col(f.name) for f in expected.fields]))
    return mismatches

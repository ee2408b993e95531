"""Declared data checks on the staged table and the marts.

Each check is an aggregate over the whole table; one aggregate per model computes all of that
model's checks in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.schemas import CLASS_LABELS, CLEAN_COLUMNS, OTHER_CLASS


class DataCheckFailed(RuntimeError):
    """At least one declared data check failed."""


def check_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: column_name, null_rows, total_rows (a column passes with 0 null rows)."""
    columns = list(columns or CLEAN_COLUMNS)
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
        for i, c in enumerate(columns)
    ])).alias("_r")
    return counts.select(rows, "_total").select(
        "_r.column_name", "_r.null_rows", F.col("_total").alias("total_rows"))


def check_accepted_values(df: DataFrame, column: str = "property_classification",
                          accepted: Sequence | None = None) -> DataFrame:
    """One row per non-null value outside ``accepted``: column_name, value, failing_rows.

    The comparison is exact; nulls pass. The check passes when no row is returned.
    """
    accepted = list(CLASS_LABELS) if accepted is None else list(accepted)
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(accepted))
            .groupBy(c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("failing_rows"))
            .select(F.lit(column).alias("column_name"), "value", "failing_rows"))


# The declared checks: model -> [(column, test, accepted values or None)].
DECLARED_CHECKS = {
    "stage_sales": [
        ("region_en", "not_null", None),
        ("price", "not_null", None),
        ("area", "not_null", None),
        ("year", "not_null", None),
        ("classification_en", "not_null", None),
        ("classification_en", "accepted_values", [*CLASS_LABELS.values(), OTHER_CLASS]),
    ],
    "seasonal_patterns": [
        ("quarter", "not_null", None),
        ("region_en", "not_null", None),
        ("quarter", "accepted_values", [1, 2, 3, 4]),
    ],
    "emerging_cities": [
        ("city", "not_null", None),
        ("transaction_cagr", "not_null", None),
    ],
    "deal_size_trends": [
        ("year_quarter", "not_null", None),
        ("classification_en", "not_null", None),
    ],
}


def _model_checks(model: str, df: DataFrame, checks) -> DataFrame:
    aggs, rows = [], []
    for i, (column, test, accepted) in enumerate(checks):
        c = F.col(column)
        if test == "not_null":
            aggs += [F.count_if(c.isNull()).alias(f"_f{i}"), F.lit(0).cast("bigint").alias(f"_v{i}")]
        else:
            bad = c.isNotNull() & ~c.isin(list(accepted))
            aggs += [F.count_if(bad).alias(f"_f{i}"), F.count_distinct(F.when(bad, c)).alias(f"_v{i}")]
        rows.append(F.struct(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
            F.col(f"_f{i}").cast("bigint").alias("failing_rows"),
            F.col(f"_v{i}").cast("bigint").alias("failing_values"),
        ))
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check: model, column_name, test, failing_rows, failing_values, passed."""
    parts = [_model_checks(m, models[m], checks) for m, checks in DECLARED_CHECKS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def enforce(report: DataFrame) -> list:
    """Raise DataCheckFailed naming the failing checks; returns the report rows otherwise.

    The report has one row per declared check, so collecting it is bounded.
    """
    rows = report.collect()
    failed = [f"{r.model}.{r.column_name} {r.test} ({r.failing_rows} rows)" for r in rows if not r.passed]
    if failed:
        raise DataCheckFailed("data checks failed: " + "; ".join(failed))
    return rows

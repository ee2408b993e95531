"""The full refresh: mapping, ingest, audit, lake, warehouse table, profile, staging, marts,
publication, data checks and CSV export, as one Spark application.

Each mart is computed once and written to Parquet in the shared folder; the checks, the
publication and the export then read the written marts instead of recomputing them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.operators import marts as M
from deedlake.operators.ingest import ingest_profile
from deedlake.operators.quality import enforce, quality_report
from deedlake.operators.regions import REGION_COLUMNS
from deedlake.schemas import REGION_TABLE, RELATION_NAMES, WAREHOUSE_SCHEMA, WAREHOUSE_TABLE
from deedlake.sources.marts_csv import export_marts_csv
from deedlake.sources.steps import written
from deedlake.sources.warehouse import load_sales_warehouse, publish_relations, replace_table


def write_models(clean: DataFrame) -> dict[str, DataFrame]:
    """The staged table of ``clean`` and its three marts, each mart computed and written once.

    The marts are built side by side: each leaves cores idle while its last tasks run.
    """
    staged = M.stage_sales(clean)
    builders = {"seasonal_patterns": M.seasonal_patterns, "emerging_cities": M.emerging_cities, "deal_size_trends": M.deal_size_trends}
    with ThreadPoolExecutor(len(builders)) as pool:
        built = {name: pool.submit(lambda name, build: written(build(staged), name), name, build) for name, build in builders.items()}
    return {"stage_sales": staged, **{name: mart.result() for name, mart in built.items()}}


def publish_models(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    """Register the staged table and the marts under their relation names; return relation, row_count."""
    parts = []
    for query_name, relation in RELATION_NAMES.items():
        models[query_name].createOrReplaceTempView(relation)
        parts.append(spark.table(relation).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(relation).alias("relation"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild(spark: SparkSession, clean: DataFrame, run_dir: str) -> tuple[list[dict], list[dict], list[dict]]:
    """Build the marts from clean sales, check, publish and export them; returns checks, exports and relations.

    Each mart is computed once. A failing check stops the run before
    anything is published or exported.
    """
    models = write_models(clean)
    checks = enforce(quality_report(models))
    relations = publish_models(spark, models).collect()
    exports = export_marts_csv(spark, {m: df for m, df in models.items() if m != "stage_sales"}, f"{run_dir}/export").collect()
    return [r.asDict() for r in checks], [r.asDict() for r in exports], [r.asDict() for r in relations]


def rebuild_summary(spark: SparkSession, checks: list[dict], exports: list[dict], relations: list[dict]) -> DataFrame:
    """One row per published relation: its rows, passed checks and exported rows (null if not exported)."""
    exported = {r["mart"]: r["data_rows"] for r in exports}
    counts = {r["relation"]: r["row_count"] for r in relations}
    rows = [(relation, counts[relation], sum(c["passed"] for c in checks if c["model"] == model), exported.get(model))
            for model, relation in RELATION_NAMES.items()]
    return spark.createDataFrame(rows, "relation string, row_count bigint, checks_passed int, exported_rows bigint")


def build_warehouse(spark: SparkSession, region_variants: DataFrame, lake_path: str, warehouse_dir: str) -> DataFrame:
    """Lasting relations for the region spellings, the clean sales, the staged table and the marts.

    They are entries of the session's catalog, so every later session that uses the catalog reads them by name. The
    staged table and the marts switch to their new rows only after the data checks pass. Returns relation, row_count
    and column_count as a new session finds them.
    """
    replace_table(region_variants.select(*REGION_COLUMNS), REGION_TABLE)
    clean = load_sales_warehouse(spark, lake_path, warehouse_dir)
    models = write_models(clean)
    enforce(quality_report(models))
    publish_relations(lake_path, {RELATION_NAMES[m]: df for m, df in models.items() if m != "stage_sales"})
    later = spark.newSession()
    found = [(name, later.table(name)) for name in (REGION_TABLE, f"{WAREHOUSE_SCHEMA}.{WAREHOUSE_TABLE}", *RELATION_NAMES.values())]
    return spark.createDataFrame([(name, df.count(), len(df.columns)) for name, df in found], "relation string, row_count bigint, column_count int")


@dataclass
class RefreshResult:
    lake_path: str
    audit: dict
    profile: dict
    checks: list
    exports: list
    relations: list
    steps: list = field(default_factory=list)


def full_refresh(spark: SparkSession, data_dir: str, run_dir: str) -> RefreshResult:
    """Run the whole chain; a failing data check stops the run before marts are published or exported."""
    from deedlake import jobs  # the job entry points build the cleaning inputs

    run = jobs.ingest(spark, data_dir, f"{run_dir}/lake/moj_sales")
    audit = run.audit()
    table = load_sales_warehouse(spark, run.lake_path, f"{run_dir}/warehouse")
    profile = ingest_profile(table).first().asDict()
    built = rebuild(spark, table, run_dir)
    return RefreshResult(run.lake_path, audit, profile, *built)


def refresh_summary(spark: SparkSession, result: RefreshResult) -> DataFrame:
    """One row per step of a refresh: step, item, value."""
    rows = [("audit", k, int(v)) for k, v in result.audit.items()]
    rows += [("profile", k, int(v) if v is not None else None) for k, v in result.profile.items()]
    rows += [("publish", r["relation"], int(r["row_count"])) for r in result.relations]
    rows += [("check", f"{r['model']}.{r['column_name']}.{r['test']}", int(r["failing_rows"])) for r in result.checks]
    rows += [("export", r["mart"], int(r["data_rows"])) for r in result.exports]
    return spark.createDataFrame(rows, "step string, item string, value bigint")

"""Runnable jobs: each reads an extract folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the raw-row tables, the file catalog and
the lookups as Parquet. The ingest writes the clean table under the session's shared folder.

Mart and report jobs also take ``lake_path``, a clean table that an ingest has written. Without one they
ingest first. Reports take the reader's selections; ``None`` selects all.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deedlake import functions as fn
from deedlake.operators import ingest as ing
from deedlake.operators import layout, marts, quality, reports, review
from deedlake.operators.regions import load_region_mapping, read_region_variants, region_lookup_table
from deedlake.plans import refresh
from deedlake.schemas import ALTERNATE_TABLE_RENAMES, RELATION_NAMES
from deedlake.session import shared_path
from deedlake.sources import csv_files, lake, marts_csv, steps, warehouse
from deedlake.sources.tables import ExtractTables


logger = logging.getLogger(__name__)


def new_run_dir(spark: SparkSession) -> str:
    """A fresh folder under the shared checkpoint folder for one run's outputs."""
    return shared_path(spark, "deedlake-runs", uuid.uuid4().hex)


def cleaning_inputs(spark: SparkSession, data_dir: str) -> ing.CleaningInputs:
    t = ExtractTables(spark, data_dir)
    return ing.CleaningInputs(
        deed_rows=t.deed_rows,
        deed_rows_alt=t.deed_rows_alt,
        source_files=t.source_files,
        mapping=load_region_mapping(t.region_variants),
    )


class IngestRun:
    """Result of one ingest: the lake path, the clean table read back and the observed audit."""

    def __init__(self, spark: SparkSession, lake_path: str, observation):
        self.spark = spark
        self.lake_path = lake_path
        self._observation = observation

    @property
    def clean(self) -> DataFrame:
        return lake.read_sales_lake(self.spark, self.lake_path)

    def audit(self) -> dict[str, int]:
        m = self._observation.get
        read, rejected = int(m["rows_read"]), int(m["rows_rejected"])
        return {"rows_read": read, "rows_rejected": rejected, "rows_kept": read - rejected}


class FolderIngestRun(IngestRun):
    """Result of ingesting a folder of CSV files, with the records that differ from their headers."""

    def __init__(self, spark: SparkSession, lake_path: str, observation, malformed: DataFrame):
        super().__init__(spark, lake_path, observation)
        self.malformed = malformed

    def audit(self) -> dict[str, int]:
        """Rows read, rejected and kept; and records that were left out, as they have too many cells, or lack some."""
        cells = F.col("record_cells") - F.col("header_cells")
        apart = self.malformed.agg(F.count_if(cells > 0).alias("records_left_out"), F.count_if(cells < 0).alias("records_cut_short"))
        return super().audit() | apart.first().asDict()


def clean_table_root(spark: SparkSession, data_dir: str) -> str:
    """Where the versions of the clean table of ``data_dir`` are kept."""
    return shared_path(spark, "clean-sales", hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])


def _write_clean(spark: SparkSession, conformed: DataFrame, data_dir: str, lake_path: str | None) -> tuple[str, Observation]:
    """Write the valid rows to ``lake_path``, or as the current version of the clean table of ``data_dir``.

    Rows are counted during the write, so the audit costs no extra scan.
    """
    root = None if lake_path else clean_table_root(spark, data_dir)
    path = lake_path or steps.new_version(root)
    kept, observation = ing.observe_audit(conformed)
    lake.write_sales_lake(kept, path)
    if root:
        steps.publish_version(spark, root, path)
    return path, observation


def ingest(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> IngestRun:
    """Clean both layouts and write the clean table in one pass; log the rows read, rejected and kept.

    Without ``lake_path`` this becomes the current version of the folder's clean table, in place of
    the previous run's.
    """
    run = IngestRun(spark, *_write_clean(spark, cleaning_inputs(spark, data_dir).conformed(), data_dir, lake_path))
    logger.info("clean sales of %s written to %s: %s", data_dir, run.lake_path, run.audit())
    return run


def ingest_csv_folder(spark: SparkSession, folder: str, mapping_file: str, lake_path: str | None = None) -> FolderIngestRun:
    """Clean the sales files of a plain folder and write them as a clean table; log what was read and set aside.

    Every file's own header names its columns. ``mapping_file`` is the region spelling lookup as a headed CSV file.
    Without ``lake_path`` the table becomes the current version of the folder's clean table.
    """
    texts = csv_files.read_file_texts(spark, folder)
    malformed = steps.written(csv_files.malformed_records(texts), "malformed-records")
    mapping = load_region_mapping(read_region_variants(spark, mapping_file))
    path, observation = _write_clean(spark, ing.clean_bound_rows(csv_files.scan_file_texts(texts), mapping), folder, lake_path)
    run = FolderIngestRun(spark, path, observation, malformed)
    logger.info("clean sales of %s written to %s: %s", folder, path, run.audit())
    return run


def replace_deliveries(spark: SparkSession, folder: str, mapping_file: str, lake_path: str) -> DataFrame:
    """Take a folder of new downloads into the clean table at ``lake_path``, and return the whole table.

    A file that the table already has replaces its earlier rows, in whatever quarters they are dated; other files are added.
    """
    texts = csv_files.read_file_texts(spark, folder)
    mapping = load_region_mapping(read_region_variants(spark, mapping_file))
    arriving = ing.clean_sales(ing.clean_bound_rows(csv_files.scan_file_texts(texts), mapping))
    lake.replace_deliveries(spark, lake_path, arriving, texts.select(F.col("file_name").alias("source_file")))
    return lake.read_sales_lake(spark, lake_path)


def malformed_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of a folder's sales files that have more or fewer cells than their header."""
    return csv_files.malformed_records(csv_files.read_file_texts(spark, folder))


def _referenced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales with their transaction_ref, straight from the raw tables."""
    return ing.clean_sales(cleaning_inputs(spark, data_dir).conformed(["transaction_ref"]))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales straight from the raw tables, for jobs that read them once."""
    return ing.clean_sales(cleaning_inputs(spark, data_dir).conformed())


def staged_sales(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Staged sales of the clean table at ``lake_path``, or of one ingested now.

    Marts read their input more than once, so writing the cleaned sales first is faster than
    cleaning them in every pass.
    """
    return marts.stage_sales(lake.read_sales_lake(spark, lake_path or ingest(spark, data_dir).lake_path))


def _models(spark: SparkSession, data_dir: str, lake_path: str | None) -> dict[str, DataFrame]:
    """The staged table and the three marts, over one clean table."""
    return refresh.write_models(lake.read_sales_lake(spark, lake_path or ingest(spark, data_dir).lake_path))


def _published(model: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(RELATION_NAMES[model])
    return df


# ---- cleaning rules, one row per distinct input text -------------------------------------

def _scan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ExtractTables(spark, data_dir)
    return ing.scan_sales_files(t.deed_rows, t.deed_rows_alt)


def scan_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales-file row of both layouts as text, null tokens as null."""
    return _scan(spark, data_dir)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sales-file rows cleaned into the 14 clean columns, invalid prices and areas included."""
    return cleaning_inputs(spark, data_dir).conformed()


def ingest_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales written as the folder's clean table, in place of the previous run's, and read back."""
    return ingest(spark, data_dir).clean


def rebuild_marts(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Marts built anew from the clean table an earlier ingest wrote, then checked, published and exported.

    Takes the table at ``lake_path``, else the current version of the folder's clean table, and ingests
    only if there is none. A failing check fails the job before anything is exported.
    """
    path = lake_path or steps.current_version(spark, clean_table_root(spark, data_dir)) or ingest(spark, data_dir).lake_path
    return refresh.rebuild_summary(spark, *refresh.rebuild(spark, lake.read_sales_lake(spark, path), new_run_dir(spark)))


def stage_sales(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Valid dated sales with class labels and price per m²."""
    return staged_sales(spark, data_dir, lake_path)


def seasonal_patterns(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """The seasonal mart, published under its relation name."""
    return _published("seasonal_patterns", marts.seasonal_patterns(staged_sales(spark, data_dir, lake_path)))


def emerging_cities(spark: SparkSession, data_dir: str, lake_path: str | None = None,
                    min_span: int = marts.MIN_SPAN, min_base: int = marts.MIN_BASE) -> DataFrame:
    """The growth mart, published under its relation name."""
    staged = staged_sales(spark, data_dir, lake_path)
    return _published("emerging_cities", marts.emerging_cities(staged, min_span, min_base))


def deal_size_trends(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """The deal-size mart, published under its relation name."""
    return _published("deal_size_trends", marts.deal_size_trends(staged_sales(spark, data_dir, lake_path)))


def yearly_city_stats(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Yearly sales per city and region."""
    return marts.yearly_city_stats(staged_sales(spark, data_dir, lake_path))


def monthly_price_index(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Sales count and median price per m² of each region and month."""
    return marts.monthly_price_index(staged_sales(spark, data_dir, lake_path))


def district_activity(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Yearly sales count and median price of each district."""
    return marts.district_activity(staged_sales(spark, data_dir, lake_path))


def city_year_range(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """First and last sales year per city and region."""
    return marts.city_year_range(staged_sales(spark, data_dir, lake_path))


def deal_size_changes(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """National yearly medians of each property class and their change from the year before."""
    return marts.deal_size_changes(staged_sales(spark, data_dir, lake_path))


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct price and area text with its parsed value."""
    scan = _scan(spark, data_dir)
    texts = scan.select(F.explode(F.array(
        F.struct(F.lit("price").alias("source_column"), F.col("price").alias("text")),
        F.struct(F.lit("area").alias("source_column"), F.col("area").alias("text")),
    )).alias("t")).select("t.*").distinct()
    return texts.withColumn("value", fn.clean_numeric(F.col("text")))


def parse_deal_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct deal-date text with its parsed date."""
    texts = _scan(spark, data_dir).select(F.col("date_gregorian").alias("deal_date")).distinct()
    return texts.withColumn("date_gregorian", fn.parse_deal_date(F.col("deal_date")))


def property_count_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct property-count text with its integer count."""
    texts = _scan(spark, data_dir).select(F.col("property_count").alias("property_count_text")).distinct()
    return texts.withColumn("property_count", fn.property_count_default(F.col("property_count_text")))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct alternate-layout city and district text with its stripped form."""
    alt = ing.scan_raw_table(ExtractTables(spark, data_dir).deed_rows_alt, ALTERNATE_TABLE_RENAMES)
    texts = alt.select(F.explode(F.array(
        F.struct(F.lit("city_text").alias("source_column"), F.col("city_raw").alias("value")),
        F.struct(F.lit("district_text").alias("source_column"), F.col("district").alias("value")),
    )).alias("t")).select("t.*").distinct()
    return texts.withColumn("stripped", fn.strip_text(F.col("value")))


def canonicalize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct region text of the sales files with its canonical Arabic and English names."""
    inputs = cleaning_inputs(spark, data_dir)
    texts = inputs.scan().select(F.col("region_ar").alias("region_text")).distinct()
    return region_lookup_table(texts, inputs.mapping)


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct clean sale date with its year, quarter and quarter key."""
    dates = clean_sales(spark, data_dir).select("date_gregorian").distinct()
    return dates.withColumns(fn.calendar_keys(F.col("date_gregorian")))


def classify_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct class text of the clean sales with its English and Arabic labels."""
    classes = clean_sales(spark, data_dir).select("property_classification").distinct()
    return classes.select(
        "property_classification",
        fn.classify_property(F.col("property_classification")).alias("classification_en"),
        F.col("property_classification").alias("classification_ar"),
    )


def route_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout of every catalogued file."""
    return layout.route_layout(ExtractTables(spark, data_dir).source_files)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued header cell, raw and cleaned."""
    return layout.normalize_headers(ExtractTables(spark, data_dir).source_files)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column name of every header cell of a sales file."""
    return layout.rename_columns(ExtractTables(spark, data_dir).source_files)


def load_region_mapping_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated region spelling lookup."""
    return load_region_mapping(ExtractTables(spark, data_dir).region_variants)


def split_city_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and district of every sales-file row."""
    inputs = cleaning_inputs(spark, data_dir)
    return ing.split_city_district(inputs.scan(), inputs.source_files)


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-file rows left out for a missing, zero or negative price or area."""
    return ing.rejected_sales(cleaning_inputs(spark, data_dir).conformed())


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, rejected and kept."""
    return ing.ingest_audit(cleaning_inputs(spark, data_dir).conformed())


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales file's row counts, and how its sales fit the quarter it is named for."""
    inputs = cleaning_inputs(spark, data_dir)
    return ing.audit_deliveries(inputs.conformed(), inputs.source_files)


def duplicate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction references that several clean sales share."""
    return ing.duplicate_references(_referenced_sales(spark, data_dir))


def deduplicate_sales(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Clean sales without repeated lines, written as a clean table of their own that the mart jobs can take.

    The table goes to ``lake_path``, else to a new folder; the folder's own clean table keeps all lines.
    """
    path = lake_path or f"{new_run_dir(spark)}/distinct-sales"
    lake.write_sales_lake(ing.deduplicate_sales(_referenced_sales(spark, data_dir)), path)
    return lake.read_sales_lake(spark, path)


def quarter_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each quarter's sales was known after each delivery."""
    return review.quarter_completeness(clean_sales(spark, data_dir), ExtractTables(spark, data_dir).source_files)


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names of a region that differ only in spelling."""
    return review.city_spellings(marts.stage_sales(clean_sales(spark, data_dir)))


def implausible_prices(spark: SparkSession, data_dir: str, factor: float = review.IMPLAUSIBLE_FACTOR) -> DataFrame:
    """Sales whose price per m² is far from that of similar sales."""
    return review.implausible_prices(marts.stage_sales(_referenced_sales(spark, data_dir), ["transaction_ref"]), factor)


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, regions, cities and year range of the loaded clean table."""
    return ing.ingest_profile(ingest(spark, data_dir).clean)


def write_sales_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales written to a partitioned lake folder (overwriting it) and read back."""
    return ingest(spark, data_dir).clean


SAMPLE_QUARTER = 202302


def sales_for_quarter(spark: SparkSession, data_dir: str, year_quarter: int | None = SAMPLE_QUARTER) -> DataFrame:
    """The clean sales of one quarter key, read from its lake partition only."""
    return lake.sales_for_quarter(spark, ingest(spark, data_dir).lake_path, year_quarter)


def load_sales_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table raw.moj_sales recreated from a fresh lake."""
    run_dir = new_run_dir(spark)
    run = ingest(spark, data_dir, f"{run_dir}/lake/moj_sales")
    return warehouse.load_sales_warehouse(spark, run.lake_path, f"{run_dir}/warehouse")


def build_warehouse(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """The mapping, the clean sales, the staged table and the marts as relations that later sessions read by name."""
    path = lake_path or ingest(spark, data_dir).lake_path
    variants = ExtractTables(spark, data_dir).region_variants
    return refresh.build_warehouse(spark, variants, path, shared_path(spark, "warehouse"))


def approx_seasonal_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal group counts with approximate medians (rank error at most 1% of the group)."""
    return marts.approx_seasonal_medians(staged_sales(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every clean column."""
    return quality.check_not_null(clean_sales(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class texts of the clean sales outside the four known classes, with their row counts."""
    return quality.check_accepted_values(clean_sales(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """The declared checks on the staged table and the three marts; a failing check fails the job."""
    report = quality.quality_report(_models(spark, data_dir, lake_path))
    return spark.createDataFrame(quality.enforce(report), report.schema)


def export_marts_csv(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """The three marts written as headed CSV files once the data checks pass; one row per file as read back."""
    models = _models(spark, data_dir, lake_path)
    quality.enforce(quality.quality_report(models))
    del models["stage_sales"]
    return marts_csv.export_marts_csv(spark, models, f"{new_run_dir(spark)}/export")


def read_marts_csv(spark: SparkSession, data_dir: str, mart: str = "seasonal_patterns", lake_path: str | None = None) -> DataFrame:
    """A mart exported as CSV and loaded back with its types."""
    build = {"seasonal_patterns": marts.seasonal_patterns, "emerging_cities": marts.emerging_cities,
             "deal_size_trends": marts.deal_size_trends}[mart]
    out_dir = f"{new_run_dir(spark)}/export"
    marts_csv.write_mart_csv(build(staged_sales(spark, data_dir, lake_path)), marts_csv.mart_csv_path(out_dir, mart), mart)
    return marts_csv.read_mart_csv(spark, out_dir, mart)


def publish_models(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """The staged table and marts registered under their relation names, with row counts."""
    return refresh.publish_models(spark, _models(spark, data_dir, lake_path))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain; one row per reported figure of the run."""
    result = refresh.full_refresh(spark, data_dir, new_run_dir(spark))
    return refresh.refresh_summary(spark, result)


def seasonal_heatmap(spark: SparkSession, data_dir: str, regions: Sequence[str] | None = None,
                     years: Sequence[int] | None = None, lang: str = "en", lake_path: str | None = None) -> DataFrame:
    """Mean quarterly sales per region, a column for each quarter."""
    return reports.seasonal_heatmap(seasonal_patterns(spark, data_dir, lake_path), regions, years, lang)


def seasonal_average(spark: SparkSession, data_dir: str, regions: Sequence[str] | None = None,
                     years: Sequence[int] | None = None, lang: str = "en", lake_path: str | None = None) -> DataFrame:
    """Mean quarterly sales per region and quarter in long form."""
    return reports.seasonal_average(seasonal_patterns(spark, data_dir, lake_path), regions, years, lang)


def outperforming_quarters(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """How often and how far each quarter beats the year's average, per region."""
    return reports.outperforming_quarters(seasonal_patterns(spark, data_dir, lake_path))


def top_emerging_cities(spark: SparkSession, data_dir: str, regions: Sequence[str] | None = None,
                        n: int = reports.TOP_N_DEFAULT, lang: str = "en", lake_path: str | None = None) -> DataFrame:
    """The ``n`` best-ranked cities of the selected regions with their display names."""
    growth = emerging_cities(spark, data_dir, lake_path)
    return reports.top_emerging_cities(growth, ExtractTables(spark, data_dir).city_labels, regions, n, lang)


def deal_size_series(spark: SparkSession, data_dir: str, regions: Sequence[str] | None = None,
                     lang: str = "en", lake_path: str | None = None) -> DataFrame:
    """Quarterly deal-size series per class over the selected regions."""
    return reports.deal_size_series(deal_size_trends(spark, data_dir, lake_path), regions, lang)


def region_decision_brief(spark: SparkSession, data_dir: str, classification: str = "Residential",
                          lake_path: str | None = None) -> DataFrame:
    """When, where and what to buy in each region."""
    m = _models(spark, data_dir, lake_path)
    return reports.region_decision_brief(m["seasonal_patterns"], m["emerging_cities"], m["deal_size_trends"], classification)


def market_kpis(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Headline figures of the market report."""
    m = _models(spark, data_dir, lake_path)
    return reports.market_kpis(m["seasonal_patterns"], m["deal_size_trends"], m["emerging_cities"])


def filter_domains(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Region and year choices for the report filters."""
    return reports.filter_domains(seasonal_patterns(spark, data_dir, lake_path))


def translate_region(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """English -> Arabic region names of the seasonal mart."""
    return reports.translate_region(seasonal_patterns(spark, data_dir, lake_path))

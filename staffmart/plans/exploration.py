"""Exploratory analysis: preview, clean and report on source data, then write its star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staffmart.operators.cleaning import enrich
from staffmart.operators.frames import describe_schema, preview, union_all
from staffmart.plans.star_etl import store_enriched
from staffmart.quality.delivery import read_checked_source
from staffmart.reports import overview
from staffmart.runtime import cached, create_local_df, pin
from staffmart.sources.star_store import StarStore


def run_exploration(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Print samples and the schema, overwrite the tables under ``root`` and return the reports."""
    raw = read_checked_source(spark, source)
    _show("Raw records", preview(raw))
    _show("Columns", describe_schema(raw))
    with cached(enrich(raw)) as enriched:
        _show("Enriched records", preview(enriched))
        reports = pin(build_overview_reports(enriched))
        _show("Stored facts", store_enriched(enriched, StarStore(spark, root)))
    return reports


def build_overview_reports(cleaned: DataFrame) -> DataFrame:
    """Union the four overview reports as ``report``, ``label``, ``value`` and ``place`` columns."""
    ranked_industries = enumerate(overview.top_industries(cleaned).collect(), start=1)
    reports = {
        "clean_rows": overview.row_count(cleaned).toDF("value"),
        "status_count": overview.count_by_status(cleaned).toDF("label", "value"),
        "avg_salary": overview.avg_salary_by_industry(cleaned).toDF("label", "value"),
        "top_productivity": create_local_df(
            cleaned.sparkSession,
            [(*row, rank) for rank, row in ranked_industries],
            "label string, value double, place int",
        ),
    }
    combined = union_all(
        df.withColumn("report", lit(name)) for name, df in reports.items()
    )
    return combined.select("report", "label", "value", "place")


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(truncate=40)

"""Layer jobs run over a folder of input tables.

Each function takes a session and the folder of input tables, runs one job into a fresh
folder under the shared checkpoint folder (``spark.checkpoint.dir``), and returns a
DataFrame over what the job produced.  The landed-lines table stands for the landed files:
it holds exactly their lines and object keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import batches, control, jobs, profiles, queries, sales
from strata.plans.sources import SalesSources
from strata.session import materialize, run_folder

# The clock these runs stamp into lineage columns and run-log records, so reruns compare equal.
RUN_CLOCK = dt.datetime(2025, 1, 8, 0, 0, 0)


def land_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every landed line into a new bronze Parquet layer; returns the bronze rows."""
    src = SalesSources(spark, folder)
    layout = jobs.Layout(run_folder(spark, "land-to-bronze"))
    return jobs.land_to_bronze(spark, src.landing, layout.bronze, jobs.RunLog(spark, layout.run_log), RUN_CLOCK)


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver job for 'sales_data' on the landed lines as bronze."""
    src = SalesSources(spark, folder)
    layout = jobs.Layout(run_folder(spark, "bronze-to-silver"))
    return jobs.bronze_to_silver(spark, src.landing, src.channels, src.configs, src.rules, layout,
                                 sales.SALES_TABLE, RUN_CLOCK)


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build and (if the gold gate passes) publish the lake star; returns the fact."""
    src = SalesSources(spark, folder)
    silver = sales.enrich_with_channel(sales.clean_by_config(src.landing, src.config(sales.SALES_TABLE)),
                                       src.channels)
    layout = jobs.Layout(run_folder(spark, "silver-to-gold"))
    # Gold is built from a silver table, as in the pipeline: stage the silver rows once.
    return jobs.silver_to_gold(spark, materialize(silver, "silver"), src.rules, layout, RUN_CLOCK,
                               persist_input=False)


def medallion_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Landing to gold with a gate after each layer; one status row per layer."""
    src = SalesSources(spark, folder)
    layout = jobs.Layout(run_folder(spark, "medallion"))
    return jobs.medallion_end_to_end(spark, src.landing, src.channels, src.configs, src.rules, layout, RUN_CLOCK)


def channel_lookup_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the channel lookup by its configuration into a silver table."""
    src = SalesSources(spark, folder)
    layout = jobs.Layout(run_folder(spark, "channel-silver"))
    return jobs.channel_lookup_to_silver(spark, src.channels, src.configs, layout, now=RUN_CLOCK)


def raw_to_detail_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build the detail star, write it as CSV, and return the fact as written."""
    src = SalesSources(spark, folder)
    fact, _negatives = jobs.raw_to_detail_star(spark, src.landing, src.channels,
                                               run_folder(spark, "detail-star"))
    return fact


def export_reports_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the detail star and the business answers as CSV folders; one row per dataset."""
    src = SalesSources(spark, folder)
    return jobs.export_reports_csv(spark, src.landing, src.channels, src.config(sales.SALES_TABLE),
                                   run_folder(spark, "exports"))


def monthly_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish monthly volume per region, trade group and brand as a gold table; returns the table."""
    layout = jobs.Layout(run_folder(spark, "monthly-mart"))
    return jobs.publish_monthly_mart(spark, queries.silver_rows(spark, folder), layout, RUN_CLOCK)


def file_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Find each landed file's date format and write all lines with their dates read by it; returns
    one row per file."""
    landing = SalesSources(spark, folder).landing
    formats = materialize(control.file_date_formats(landing), "date-formats")
    control.lines_with_dates(landing, formats).write.parquet(run_folder(spark, "dated-lines"))
    return formats


def quarantine_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver and gold from the rows that have all required values; returns all rows, with what
    the others lack."""
    src = SalesSources(spark, folder)
    return jobs.quarantine_to_gold(spark, queries.silver_rows(spark, folder), src.rules, jobs.Layout(run_folder(spark, "quarantine")),
                                   src.config(sales.SALES_TABLE).partition_keys, RUN_CLOCK)


def batch_loads_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files in one batch run per month; returns what each run added to bronze and silver."""
    src = SalesSources(spark, folder)
    return batches.load_by_month(spark, src.landing, src.arrivals, src.channels, src.config(sales.SALES_TABLE),
                                 jobs.Layout(run_folder(spark, "monthly-batches")), RUN_CLOCK)


def conformed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales with one spelling per brand, region and trade channel, and with channel groups."""
    src = SalesSources(spark, folder)
    clean = materialize(sales.clean_by_config(src.landing, src.config(sales.SALES_TABLE)), "clean-sales")
    return sales.conformed_sales(clean, src.channels)


def refresh_silver_months(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh silver with the latest month's files, rewriting only the months they touch; returns each
    month's rows before and after, and its volume."""
    src = SalesSources(spark, folder)
    return batches.refresh_with_latest_files(spark, src.landing, src.arrivals, src.channels, src.config(sales.SALES_TABLE),
                                             jobs.Layout(run_folder(spark, "refreshed-months")), RUN_CLOCK)


def landing_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Land all lines, store a profile of each file, and show how the columns changed from month to month."""
    src = SalesSources(spark, folder)
    layout = jobs.Layout(run_folder(spark, "file-profiles"))
    jobs.land_to_bronze(spark, src.landing, layout.bronze)
    return profiles.profile_history(profiles.profile_new_files(spark, layout), src.arrivals)

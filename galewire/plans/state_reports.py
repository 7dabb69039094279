"""Job that runs all single-state reports for a given state, year, warning types and asset classes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from galewire.operators.sizing import checkpoint
from galewire.plans import scope
from galewire.plans.state_analysis import StateAnalysis
from galewire.session import run_concurrently, new_working_folder
from galewire.sources.tables import Sources

log = logging.getLogger(__name__)

REPORTS = (
    StateAnalysis.warning_type_counts,
    StateAnalysis.asset_profile,
    StateAnalysis.exposure_summary,
    StateAnalysis.exposure_rate,
    StateAnalysis.tornado_characteristics,
    StateAnalysis.thunderstorm_profile,
    StateAnalysis.frequency_summary,
    StateAnalysis.observed_asset_counts,
)
_GROUP_COLUMNS = ("group_1", "group_2", "group_3")
_MEASURES_SCHEMA = "report string, group_1 string, group_2 string, group_3 string, measure string, value double"


def write_state_reports(
    sources: Sources,
    folder: str,
    state: str = scope.HOME_STATE,
    year: int = scope.YEAR,
    warning_types: Sequence[str] = scope.WARNING_TYPES,
    asset_classes: Sequence[str] = scope.ASSET_CLASSES,
) -> dict[str, DataFrame]:
    """Overwrite each report in a subfolder named after it, and return the written reports by name.

    Nothing is written until every report has been computed, so an unknown state or a failed join
    leaves the existing output unchanged.
    """
    scope.require_state(sources, state)
    spark = sources.spark
    analysis = StateAnalysis(sources, state, year, warning_types, asset_classes)
    analysis.prepare_for_many_reports()
    report_dfs = run_concurrently(
        spark, *(partial(report, analysis) for report in REPORTS)
    )
    checkpointed_dfs = run_concurrently(
        spark, *(partial(checkpoint, df) for df in report_dfs)
    )
    for report, report_df in zip(REPORTS, checkpointed_dfs):
        report_df.write.parquet(f"{folder}/{report.__name__}", "overwrite")
    return {
        report.__name__: spark.read.parquet(f"{folder}/{report.__name__}")
        for report in REPORTS
    }


def _unpivot_measures(report_name: str, report_df: DataFrame) -> DataFrame:
    """Unpivot a report to long format, with one row per group and measure."""
    dimensions = [
        column for column, dtype in report_df.dtypes if dtype in ("string", "boolean")
    ]
    group_exprs = [
        *map(col, dimensions),
        *[lit(None)] * (len(_GROUP_COLUMNS) - len(dimensions)),
    ]
    return report_df.select(
        lit(report_name).alias("report"),
        *(
            expr.cast("string").alias(column)
            for column, expr in zip(_GROUP_COLUMNS, group_exprs)
        ),
        *(col(column).cast("double") for column in report_df.drop(*dimensions).columns),
    ).unpivot(["report", *_GROUP_COLUMNS], None, "measure", "value")


def state_report_job(
    spark: SparkSession,
    data_dir: str,
    state: str = "US-OH",
    year: int = 2025,
    warning_types: Sequence[str] = ("SV", "TO", "FF"),
    asset_classes: Sequence[str] = (
        "power_line",
        "substation",
        "power_pole",
        "minor_line",
    ),
) -> DataFrame:
    """Write all reports for a state's distribution grid, including flash floods, and return the unpivoted measures."""
    folder = new_working_folder(spark, "state_reports")
    try:
        reports = write_state_reports(
            Sources(spark, data_dir), folder, state, year, warning_types, asset_classes
        )
    except scope.UnknownState as error:
        log.warning("%s", error)
        return spark.createDataFrame([], _MEASURES_SCHEMA)
    return reduce(
        DataFrame.union, (_unpivot_measures(*report) for report in reports.items())
    )

"""Build the full data quality report. All sections share a single shuffle of the raw trips."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tripstrata.functions.quoting import quote_literal, quote_identifier
from tripstrata.operators import accounting, profiling
from tripstrata.operators.dedup import COPY_COUNT_COLUMN
from tripstrata.operators.frames import union_by_name
from tripstrata.operators.outliers import EXACT
from tripstrata.operators.rules import REASON_COLUMN, filter_valid, quarantine
from tripstrata.session import bound_task_memory, scale_shuffle_partitions
from tripstrata.sources.scratch import stage
from tripstrata.trips import fares, marts, quality
from tripstrata.trips.cleaning import CAPS, CLEANING_RULES, PICKUP, counted_trips


def _unpivot_section(
    section_no: int, section: str, df: DataFrame, item_column: str | None
) -> DataFrame:
    """Unpivot a report section to long format. `item_column` identifies the rows of a multi-row section."""
    metric_structs = []
    for field in df.schema:
        if field.name != item_column:
            column = quote_identifier(field.name)
            value = (
                column
                if isinstance(field.dataType, (NumericType, BooleanType))
                else "NULL"
            )
            metric_structs.append(
                f"struct({quote_literal(field.name)} AS metric, CAST({value} AS DOUBLE) AS value,"
                f" CAST({column} AS STRING) AS text)"
            )
    return df.selectExpr(
        f"{section_no} AS section_no",
        f"{quote_literal(section)} AS section",
        f"CAST({quote_identifier(item_column) if item_column else quote_literal('all')} AS STRING) AS item",
        f"inline(array({', '.join(metric_structs)}))",
    )


def build_quality_report(raw_df: DataFrame) -> DataFrame:
    """Return one row per metric, with columns `section_no`, `section`, `item`, `metric`, `value` and `text`.

    The sections cover the source profile, null counts, anomalies, rule history, cleaning results,
    rejection reasons, sparse distance buckets and fare outliers.
    `value` is null for non-numeric metrics. Quartiles are exact, so the report is deterministic.
    """
    bound_task_memory(raw_df.sparkSession)
    scale_shuffle_partitions(raw_df.sparkSession, raw_df.count())
    counted_df = stage(counted_trips(raw_df).select(*CAPS, COPY_COUNT_COLUMN))
    clean_df = filter_valid(counted_df, CLEANING_RULES)
    fences = fares.compute_fare_fences(clean_df, EXACT)

    profile_df = raw_df.agg(
        *profiling.shape_measures(raw_df), *profiling.range_measures(PICKUP, "pickup")
    )
    retention_df = accounting.with_retention(
        accounting.reconcile(counted_df, CLEANING_RULES)
    )
    reasons_df = (
        quarantine(counted_df, CLEANING_RULES)
        .groupBy(REASON_COLUMN)
        .agg(F.sum(COPY_COUNT_COLUMN).alias("rejected_rows"))
    )
    sparse_buckets_df = (
        marts.compute_bucket_coverage(marts.build_fare_by_distance(clean_df))
        .filter("thin")
        .drop("thin", "cumulative_trips")
    )
    outlier_summary_df = fares.summarize_outliers(
        fares.filter_fare_outliers(clean_df, fences), fences
    )
    sections = [
        ("source_profile", profile_df, None),
        ("nulls", profiling.null_counts(raw_df), None),
        ("anomalies", quality.measure_anomaly_impact(raw_df), "check_name"),
        (
            "rule_history",
            accounting.compare_rule_versions(counted_df, quality.RULE_HISTORY),
            "version",
        ),
        ("cleaning_result", retention_df, None),
        ("rejections", reasons_df, REASON_COLUMN),
        ("thin_buckets", sparse_buckets_df, "distance_bucket"),
        (
            "outliers",
            outlier_summary_df.select(
                "*", *fences.columns("lower_bound", "upper_bound")
            ),
            None,
        ),
    ]
    return union_by_name(
        _unpivot_section(section_no, *section)
        for section_no, section in enumerate(sections, start=1)
    )


def render_markdown(report_df: DataFrame) -> str:
    """Render the report as Markdown. Collects at most a few hundred rows, regardless of input size."""
    metric_rows = report_df.orderBy(
        "section_no", F.expr("try_cast(item AS BIGINT)"), "item", "metric"
    ).collect()
    lines = ["# Data quality report"]
    for section, rows in groupby(metric_rows, key=lambda row: row.section):
        lines += [
            "",
            f"## {section.replace('_', ' ').capitalize()}",
            "",
            "| Item | Metric | Value |",
            "|---|---|--:|",
        ]
        for row in rows:
            formatted_value = (
                (row.text or "")
                if row.value is None
                else f"{row.value:,.4f}".rstrip("0").rstrip(".")
            )
            lines.append(f"| {row.item} | {row.metric} | {formatted_value} |")
    return "\n".join(lines) + "\n"

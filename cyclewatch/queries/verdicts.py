"""End-to-end detection queries: risk scores, verdicts, reports and detector evaluation."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.functions.severity import CRITICAL
from cyclewatch.operators import calibration, evaluation, reports
from cyclewatch.operators.cycles import cycle_diagnostics
from cyclewatch.operators.fusion import (
    SUMMARY_COLUMNS,
    VOTE_COLUMNS,
    recompute_verdicts_with_tuned_drift,
)
from cyclewatch.plans import jobs
from cyclewatch.plans.run import flag_readings
from cyclewatch.queries.plant import PLANT, distance_run, forest_run, plant_signal
from cyclewatch.schema import CYCLE, MACHINE, SEGMENT, SEQ, SERIES
from cyclewatch.sources.csv_tables import read_csv
from cyclewatch.sources.tables import read_table
from cyclewatch.workspace import new_folder

_RISK_COLUMNS = (
    "spike_flag",
    "drift_flag",
    "shape_sev",
    "model_score",
    "model_weight",
    "risk",
    "risk_smoothed",
)


def fleet_detection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all four detectors over every motor, save the reports, and return the saved cycle summary."""
    output_folder = new_folder(spark, "reports")
    run, paths = jobs.run_detection(
        plant_signal(spark, folder, MACHINE), output_folder, PLANT, statistics=()
    )
    summary = read_csv(spark, paths["cycle_summary"], run.verdicts.schema)
    return summary.select(SERIES, CYCLE, *SUMMARY_COLUMNS, "fused_severity")


def save_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Save the three reports, read them back, and count rows, cycles and critical rows per motor and report."""
    run = distance_run(spark, folder, MACHINE)
    paths = jobs.save_reports(run, new_folder(spark, "reports"))
    report_specs = {
        "event_log": (run.events.schema, "severity"),
        "cycle_summary": (run.verdicts.schema, "fused_severity"),
        "anomaly_report": (run.report.schema, "fused_severity"),
    }
    saved_reports = [
        read_csv(spark, paths[name], schema).selectExpr(
            SERIES, f"'{name}' AS report", CYCLE, f"{severity_col} AS grade"
        )
        for name, (schema, severity_col) in report_specs.items()
    ]
    counts = (
        functools.reduce(DataFrame.unionByName, saved_reports)
        .groupBy(SERIES, "report")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(CYCLE).alias("n_cycles"),
            F.count_if(F.col("grade") == CRITICAL).alias("n_critical"),
        )
    )
    expected_keys = (
        run.input.rows.select(SERIES)
        .distinct()
        .withColumn("report", F.explode(F.lit(list(report_specs))))
    )
    return expected_keys.join(counts, [SERIES, "report"], "left").fillna(0)


def risk_fusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute raw and smoothed risk per reading from the spike, drift, cycle shape and Isolation Forest results."""
    risk = forest_run(spark, folder).risk.select(SEQ, SERIES, SEGMENT, *_RISK_COLUMNS)
    return risk.withColumnsRenamed(
        {"model_score": "if_score", "model_weight": "if_weight"}
    )


def custom_model_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute risk per reading using the distance model instead of Isolation Forest."""
    return distance_run(spark, folder).risk.select(SEQ, SERIES, *_RISK_COLUMNS)


def risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact distribution of raw and smoothed risk per motor."""
    run = distance_run(spark, folder)
    return reports.measure_profile(run.risk, ["risk", "risk_smoothed"], run.input.sizes)


def daily_motor_health(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate load, flags and risk per motor and day to track gradual degradation."""
    return reports.daily_health(distance_run(spark, folder).risk, PLANT)


def machine_anomaly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute spike and drift rates per feeding machine to distinguish machine faults from motor faults."""
    return reports.machine_anomaly_rates(
        flag_readings(plant_signal(spark, folder, MACHINE), PLANT).rows
    )


def cycle_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the Isolation Forest, shape, spike and drift votes into one verdict per cycle."""
    return forest_run(spark, folder).verdicts.select(
        SERIES, CYCLE, "model_severity", *VOTE_COLUMNS
    )


def custom_model_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cycle summary and verdicts using the distance model instead of Isolation Forest."""
    return distance_run(spark, folder).verdicts.select(
        SERIES, CYCLE, *SUMMARY_COLUMNS, *VOTE_COLUMNS
    )


def tuned_drift_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the verdicts that change when tuned drift replaces raw drift as the supporting vote."""
    run = distance_run(spark, folder, statistics=["ewma", "cusum_pos"])
    return recompute_verdicts_with_tuned_drift(
        run.verdicts, run.tuned_drift, PLANT
    ).select(
        SERIES,
        CYCLE,
        "strong_votes",
        "drift_any_raw",
        "drift_any_tuned",
        "fused_severity",
        "tuned_severity",
        "changed",
    )


def anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each motor's 20 worst critical cycles, ranked, with a note for operators."""
    report = forest_run(spark, folder).report
    return report.select(
        SERIES, "report_rank", CYCLE, *SUMMARY_COLUMNS, "fused_severity", "notes"
    )


def fleet_anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 worst critical cycles across the fleet, as scored by the distance model."""
    return reports.fleet_report(distance_run(spark, folder).verdicts, PLANT).select(
        "report_rank",
        SERIES,
        CYCLE,
        "worst_model_score",
        "model_severity",
        "shape_severity",
        "spike_any",
        "notes",
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise a full run per motor, with flag counts and cycle counts by severity."""
    return forest_run(spark, folder).closing_counts


def detector_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each pair of detectors flags the same cycles, per motor."""
    return evaluation.detector_agreement(distance_run(spark, folder).verdicts)


def detector_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall for each detector and the fused verdict against inspection labels."""
    return evaluation.evaluate_detectors(
        distance_run(spark, folder).verdicts, read_table(spark, folder, "inspections")
    )


def limit_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each detector's score separates cycles labelled faulty, and find its optimal threshold."""
    run = distance_run(spark, folder, statistics=["inrush_mask", "z", "cusum_pos"])
    risk = run.risk
    measures = calibration.compute_cycle_measures(run.summary, run.shapes, risk)
    return calibration.calibrate_limits(
        measures, read_table(spark, folder, "inspections")
    )


def verdict_group_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each motor's critical, warn and info cycles by length and current, as a sanity check."""
    diagnostics = cycle_diagnostics(read_table(spark, folder, "readings"), PLANT)
    return evaluation.compare_verdict_groups(
        distance_run(spark, folder).verdicts, diagnostics, PLANT
    )

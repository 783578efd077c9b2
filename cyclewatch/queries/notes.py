"""A job for CSV exports that contain multiline technician notes."""

from __future__ import annotations

from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cyclewatch.plans.jobs import transform_exports

_SCHEMA = (
    "file_id string, record_no bigint, datetime timestamp_ntz, mc string, cycle_counter bigint, "
    "current double, note string, note_lines int"
)


def count_note_lines(
    spark: SparkSession, input_path: str, output_folder: str, **reader_options: Any
) -> DataFrame:
    """Write each record with its `note` unchanged and the line count in `note_lines` (0 if the note is null)."""

    def add_line_counts(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(
            note_lines=(batch["note"].astype("string").str.count("\n") + 1).fillna(0)
        )

    options = {"multi_line": True, **reader_options}
    return transform_exports(
        spark,
        input_path,
        output_folder,
        add_line_counts,
        _SCHEMA,
        extra_columns=["note"],
        **options,
    )

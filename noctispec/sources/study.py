"""Schemas and readers for a study folder, which has one Parquet table per input type, named ``TABLE.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "edf_files": "path string, modified_at timestamp, content binary",
    "signal_samples": "id string, channel string, t bigint, value double",
    "signal_blocks": (
        "block_no bigint, id string, channel_idx int, record_no bigint, received_at timestamp, digital array<smallint>"
    ),
    "channel_headers": (
        "id string, channel_idx int, channel string, unit string, phys_min double, phys_max double,"
        " dig_min int, dig_max int, samples_per_record int, record_seconds double"
    ),
    "spectrum_lines": "line_no bigint, batch_no bigint, channel string, value string, id string",
    "outcome_lines": (
        "line_no bigint, site string, nsrrid string, age string, sex string, any_cvd string, remark string"
    ),
    "risk_scores": "run_id bigint, id string, split string, label double, probability double",
    "nominal_rates": "channel string, rate_hz int",
    "window_settings": (
        "setting_id bigint, channel string, frame_length int, hop int, taper_ratio double, resolution int"
    ),
    "saved_models": (
        "model_id bigint, weighting string, intercept double, coefficients array<double>,"
        " means array<double>, scales array<double>"
    ),
}


def table_path(study_dir: str, table_name: str) -> str:
    """Return the path of a study table."""
    return f"{study_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, study_dir: str, table_name: str) -> DataFrame:
    """Read a study table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(study_dir, table_name)
    )

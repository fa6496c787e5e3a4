"""Input loaders and reshaping helpers shared by the queries."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from noctispec.functions.arrays import elements
from noctispec.jobs.output import JobOutput
from noctispec.operators.cohort import join_outcomes, parse_outcomes
from noctispec.operators.recordings import validate_recordings
from noctispec.operators.spectra import assemble_features, filter_valid_spectra
from noctispec.plans.partitioning import repartition_if_small
from noctispec.plans.workspace import new_scratch_path
from noctispec.sources.csv_files import write_spectrum_lines
from noctispec.sources.recording_files import read_archive
from noctispec.sources.study import read_table


def create_job_output(spark: SparkSession, prefix: str) -> JobOutput:
    """Create a job output in a new shared scratch folder."""
    return JobOutput(spark, new_scratch_path(spark, prefix))


def read_archived_files(spark: SparkSession, study: str) -> DataFrame:
    """Read the study's archived files."""
    return read_archive(read_table(spark, study, "edf_files"))


def read_validated_files(spark: SparkSession, study: str) -> DataFrame:
    """Read the study's archived files and add their validation status."""
    return validate_recordings(read_archived_files(spark, study))


def spectrum_lines(spark: SparkSession, study: str) -> DataFrame:
    """Load the lines of the study's spectra CSV."""
    return read_table(spark, study, "spectrum_lines")


def restore_spectra_csv(spark: SparkSession, study: str) -> str:
    """Write the study's spectrum lines to a new scratch folder as multiple CSV files and return its path."""
    folder = new_scratch_path(spark, "spectra-csv")
    write_spectrum_lines(
        repartition_if_small(spectrum_lines(spark, study), "line_no"), folder
    )
    return folder


def features(spark: SparkSession, study: str) -> DataFrame:
    """Return one feature row per complete archived recording."""
    return assemble_features(filter_valid_spectra(spectrum_lines(spark, study)))


def outcomes(spark: SparkSession, study: str) -> DataFrame:
    """Return the study's parsed outcome lines."""
    return parse_outcomes(read_table(spark, study, "outcome_lines"))


def members(spark: SparkSession, study: str) -> DataFrame:
    """Return the archived recordings' features joined to their diagnoses."""
    return join_outcomes(features(spark, study), outcomes(spark, study))


def explode_by_position(spectra_df: DataFrame, *columns: str) -> DataFrame:
    """Explode each ``spectrum`` into ``pos`` and ``log_power``, then select ``columns``."""
    return spectra_df.selectExpr("*", elements("spectrum", "pos", "log_power")).select(
        *columns
    )


def explode_sweep(sweep_df: DataFrame) -> DataFrame:
    """Explode a periodogram sweep into one row per setting, signal and position, with its frequency bin."""
    return explode_by_position(sweep_df, "*").selectExpr(
        "setting_id", "id", "channel", "pos", "bins[pos] AS bin", "log_power"
    )


def explode_by_bin(psd_df: DataFrame) -> DataFrame:
    """Explode each ``psd`` into one row per ``bin``."""
    return psd_df.selectExpr("* EXCEPT (psd)", elements("psd", "bin", "psd"))


def load_reference_sql(name: str) -> str:
    """Load the DuckDB statement ``sql/NAME.sql``, prepending the shared CTEs listed in its ``-- uses:`` first line."""
    folder = resources.files("noctispec.queries") / "sql"
    statement = (folder / f"{name}.sql").read_text()
    first_line = statement.partition("\n")[0]
    if not first_line.startswith("-- uses:"):
        return statement
    shared_ctes = [
        (folder / "shared" / f"{cte_name}.sql").read_text().strip()
        for cte_name in first_line.split()[2:]
    ]
    return "WITH " + ",\n".join(shared_ctes) + f"\nSELECT * FROM (\n{statement})"

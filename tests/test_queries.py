"""Compare every deterministic query with its reference implementation on a study containing edge cases."""

import pytest

from noctispec.queries import blocks, cohort, models, recordings, scores, signals
from tests.plain import recordings as plain_recordings


@pytest.fixture(scope="module")
def results(run_all, selected_queries, study):
    return run_all(selected_queries, study)


def test_spectra_preview_returns_first_rows_and_total_count(spark, study):
    all_keys = sorted({row[:2] for row in plain_recordings.extract_features(study)})
    preview_df = recordings.spectra_preview(spark, study.folder).selectExpr(
        "id", "channel", "size(spectrum)", "n_rows"
    )
    assert preview_df.collect() == [(*key, 250, len(all_keys)) for key in all_keys[:20]]

"""Parsing of recording and subject ids. Each function takes and returns SQL expression strings."""

from noctispec.functions import literals


def is_recording_file(path: str, folder: str) -> str:
    """Check whether a relative path is a ``.edf`` file directly under ``folder`` (empty for the root)."""
    prefix = f"{folder.rstrip('/')}/" if folder else ""
    return (
        f"(startswith({path}, {literals.text(prefix)}) AND endswith({path}, '.edf')"
        f" AND NOT contains(substring({path}, {len(prefix) + 1}), '/'))"
    )


def extract_recording_id(path: str) -> str:
    """The file name without its ``.edf``: ``data/visit1-7.edf`` gives ``visit1-7``."""
    return rf"regexp_replace(substring_index({path}, '/', -1), r'\.edf\z', '')"


def parse_subject_id(expr: str) -> str:
    """Parse a string of 1 to 18 digits as a bigint, returning null for any other input."""
    return rf"try_cast(regexp_extract({expr}, r'\A([0-9]{{1,18}})\z', 1) AS bigint)"


def subject_id(recording_id: str) -> str:
    """Parse the subject id from the second dash-separated token of a recording id, returning null if invalid."""
    return parse_subject_id(f"split_part({recording_id}, '-', 2)")

"""Job output folders, with per-step completion markers so that an interrupted job can resume."""

import copy
import json
import logging
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from noctispec.plans.session import SMALL_ARROW_BATCH_CONF, scoped_defaults
from noctispec.sources.storage import Location

log = logging.getLogger("noctispec")

SAVE_MODES = ("errorifexists", "resume", "overwrite")

_SPARK_SYNONYMS = {"error": "errorifexists", "ignore": "resume"}
_RUN_FILE = "_run.json"


class JobOutput:
    """Writer for the tables and reports of a single job run.

    ``mode`` controls what happens if the folder is not empty. ``errorifexists`` raises an error.
    ``resume`` continues the folder's most recent run and skips its completed steps, provided that
    ``settings`` match. ``overwrite`` starts a new run whose steps replace the existing output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mode: str = "errorifexists",
        settings: Any = None,
    ):
        mode = _SPARK_SYNONYMS.get(mode, mode)
        if mode not in SAVE_MODES:
            raise ValueError(
                f"the save mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}"
            )
        self.spark = spark
        self._folder = Location(spark, folder)
        self._run = {
            "id": uuid.uuid4().hex,
            "overwrites": mode == "overwrite",
            "settings": repr(settings),
        }

        run_file = self._folder / _RUN_FILE
        if mode == "errorifexists" and self._folder.children():
            raise FileExistsError(
                f"{folder} is not empty; use the mode 'resume' or 'overwrite'"
            )
        if mode == "resume" and run_file.exists():
            previous_run = json.loads(run_file.read_text())
            if previous_run["settings"] != self._run["settings"]:
                raise ValueError(
                    f"the run in {folder} was started with other settings: {previous_run['settings']}"
                )
            self._run = previous_run
        else:
            run_file.write_text(json.dumps(self._run), overwrite=mode == "overwrite")

    def part(self, name: str) -> "JobOutput":
        """Return a ``JobOutput`` for a subfolder of the same run."""
        sub_output = copy.copy(self)
        sub_output._folder = self._folder / name
        return sub_output

    @property
    def folder(self) -> str:
        return self._folder.path

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @property
    def _marker(self) -> str:
        return f"_finished-{self._run['id']}"

    def is_finished(self, name: str) -> bool:
        """Return whether this run has completed the step ``name``."""
        return (self._folder / f"{name}/{self._marker}").exists()

    def step(self, name: str, write_fn: Callable[[str, str], None]) -> str:
        """Write the subfolder ``name`` with ``write_fn(path, save_mode)``, unless this run already completed it."""

        def write_with_marker(target: Location) -> None:
            write_fn(
                target.path, "overwrite" if self._run["overwrites"] else "errorifexists"
            )
            (target / self._marker).write_text("")

        if self.is_finished(name):
            log.info("keeping %s", self.path(name))
        elif self._run["overwrites"]:
            write_with_marker(self._folder / name)
        else:
            self._folder.publish(name, write_with_marker)
        return self.path(name)

    def table(self, name: str, data: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Write a Parquet table and read it back. Pass a callable if building the DataFrame is itself expensive."""
        reader = self.spark.read

        def write_parquet(path: str, mode: str) -> None:
            df = data if isinstance(data, DataFrame) else data()
            with scoped_defaults(self.spark, SMALL_ARROW_BATCH_CONF):
                df.write.mode(mode).parquet(path)
            reader.schema(df.schema)

        return reader.parquet(self.step(name, write_parquet))

    def report(self, name: str, content: Any) -> None:
        """Log a small summary and write it to ``name.json``."""
        text = json.dumps(content, indent=2, ensure_ascii=False)
        log.info("%s: %s", name, text)
        file_name = f"{name}.json"
        if self._run["overwrites"]:
            (self._folder / file_name).write_text(text, overwrite=True)
        elif not (self._folder / file_name).exists():
            self._folder.publish(file_name, lambda file: file.write_text(text))

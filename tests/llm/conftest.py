from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import collect_dicts


@pytest.fixture(scope="session")
def corpus(data_folder):
    """Return the path of a sample corpus with enough labelled documents to train a model."""
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def stored(corpus):
    """Return a function that reads a table of the sample corpus without Spark."""
    return lambda name: pq.read_table(f"{corpus}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def altered_corpus(stored, tmp_path_factory):
    """Return a function that copies the corpus's documents and labels, applying synthetic overrides to one table."""

    def copy_corpus(target_table, get_overrides):
        output_dir = tmp_path_factory.mktemp("corpus")
        for name in ("documents", "labels"):
            rows = [
                row | get_overrides(row) if name == target_table else row
                for row in stored(name)
            ]
            pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
        return str(output_dir)

    return copy_corpus


class QueryResults:
    """Collected rows of named queries. They run concurrently, since each alone is too small to use all cores."""

    def __init__(self, **queries):
        with ThreadPoolExecutor(4) as pool:
            self._futures = {
                name: pool.submit(lambda fn: collect_dicts(fn()), query)
                for name, query in queries.items()
            }

    def __getitem__(self, name):
        return self._futures[name].result()


@pytest.fixture(scope="session")
def compute():
    return QueryResults

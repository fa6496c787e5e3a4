"""Training corpus pipeline: filter, deduplicate, decontaminate and mix raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder containing the labels
and the benchmark, and processes the full output of the previous stage. All stages except the last
preserve the input columns, including extra columns of any name. No stage truncates long texts, and
every stage returns an empty DataFrame for empty input.

Passage deduplication runs before decontamination. If decontamination drops the document with the first
occurrence of a passage, no copy of that passage remains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctispec.llm.corpus import read_table
from noctispec.llm.decontamination import drop_contaminated
from noctispec.llm.mixing import with_piece_texts
from noctispec.llm.near_duplicates import drop_near_duplicates
from noctispec.llm.queries import build_standard_mix
from noctispec.llm.repeated_passages import remove_repeated_passages
from noctispec.llm.scratch import store
from noctispec.llm.toxicity import drop_toxic, train_toxicity_model
from noctispec.plans.workspace import drop_scratch_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Null texts have no toxic sentences. Duplicate rows count once in training and are kept or dropped together.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null and blank texts are kept. Rows with the same id, including duplicate rows, are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and update ``n_chars``.

    A document is dropped if all its words are removed, but kept if it had none to begin with. Duplicate
    rows get the same result, because neither precedes the other.
    """
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return deduped.filter("n_removed = 0 OR n_removed < n_words").select(
        [row[name].alias(name) for name in docs.columns]
    )


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Null texts never match, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the standard training mix as text chunks, to be read in ``slot`` and ``offset`` order.

    Null and blank texts produce no chunks, long texts produce several, and duplicate rows count as separate documents.
    """
    return with_piece_texts(build_standard_mix(docs).pieces, docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents.

    Each stage's output is materialised in the shared folder and deleted once the next stage's output is written.
    """
    docs = source_docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir), name)
        if previous_docs is not source_docs:
            drop_scratch_table(previous_docs)
    return docs

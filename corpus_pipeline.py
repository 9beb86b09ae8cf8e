"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and mixing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and processes
the full output of the previous stage. All stages but the last preserve the input columns. See the operators
in `crowdgauge.llm` for how nulls, empty texts, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.llm.corpus import read_corpus_table
from crowdgauge.llm.decontamination import drop_contaminated
from crowdgauge.llm.line_dedup import drop_repeated_lines
from crowdgauge.llm.mixing import mix_sources
from crowdgauge.llm.near_dedup import drop_near_duplicates
from crowdgauge.llm.queries import training_labels
from crowdgauge.llm.toxicity import drop_toxic, fit_toxicity_model
from crowdgauge.session import build_session
from crowdgauge.sources.scratch import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model and drop documents at or above their language's threshold. No-op without labels."""
    return drop_toxic(docs, fit_toxicity_model(docs, training_labels(spark, sf_dir)))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line and update `n_chars`. Drop documents that lose all their text."""
    return drop_repeated_lines(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id of each class. Null, empty and blank texts are one class."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order. Keep null and empty texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents that contain words, returning one row per sample. `position` gives the training order."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder for the mix, in training order",
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).orderBy("position").write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

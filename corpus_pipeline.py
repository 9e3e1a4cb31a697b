"""Build training sequences from raw documents: filter toxic text, deduplicate, decontaminate, redact PII and pack.

Each stage takes the Spark session, the previous stage's output and the data directory, which contains the `labels`
and `benchmark` tables. Results are materialized as Parquet between stages. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gridtally.errors import InvalidInputError
from gridtally.llm.decontamination import drop_contaminated
from gridtally.llm.near_dedup import drop_near_duplicates
from gridtally.llm.packing import HarmonicPacker
from gridtally.llm.pii import redact_pii, starter_tagger
from gridtally.llm.queries import train_severity_model, build_training_pieces
from gridtally.llm.tables import read_table
from gridtally.llm.toxicity import drop_toxic
from gridtally.session import create_session
from gridtally.sources.files import listing
from gridtally.sources.published import PublishedTable
from gridtally.sources.scratch import materialize_step, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents. Long texts are scored in full.

    Null, empty and duplicate rows are kept, as are rows equally likely to be clean or toxic. Extra columns pass through.
    """
    return drop_toxic(docs, train_severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of near-duplicates. Long texts are compared in full.

    The similarity threshold is inclusive. Rows with no words or no id are kept. Extra columns pass through.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Long texts are checked in full.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Extra columns pass through.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`. Long texts are redacted in full.

    No rows are dropped, and null text stays null. Overlapping spans are merged. Extra columns pass through.
    """
    return redact_pii(docs, starter_tagger()).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including duplicates, into 2048-token sequences and return one row per piece.

    A document that fits in one sequence is split only if that saves more than 10% of its length in padding. Null or
    empty text becomes a single end token, equal-length pieces keep their order, and extra columns are dropped.
    """
    return build_training_pieces(docs, HarmonicPacker(max_padding=0.1))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed pieces. Empty input produces empty output.

    Each stage's output is released once the next one is written, so at most two copies of the corpus are stored.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return materialize_step(
            spark, name, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def publish(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like `run`, but publish each stage's output as a table under `output_dir` and return the tables by stage name.

    Stages that are already published are skipped, so an interrupted job resumes where it stopped.
    Raises `InvalidInputError` if the input files have changed since the first run.
    """
    current_files = listing(
        spark,
        [f"{data_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")],
    )
    manifest = PublishedTable(spark, f"{output_dir}/input_files")
    original_files = (
        manifest.read() if manifest.exists() else manifest.replace(current_files)
    )
    if (
        not current_files.union(original_files)
        .groupBy(current_files.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    ):
        raise InvalidInputError(
            f"{output_dir} was begun with other input files; choose another output folder"
        )
    docs = read_table(spark, data_dir, "documents")
    results = {}
    for name, stage in STAGES:
        table = PublishedTable(spark, f"{output_dir}/{name}")
        if not table.exists():
            with scratch_scope():
                table.replace(stage(spark, docs, data_dir))
        docs = results[name] = table.read()
    return results


def main(argv: list[str] | None = None) -> None:
    """Publish all stages and print the row count of each."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output_dir", help="folder for a table per stage; name it again to resume"
    )
    args = parser.parse_args(argv)
    for name, df in publish(create_session(), args.data_dir, args.output_dir).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()

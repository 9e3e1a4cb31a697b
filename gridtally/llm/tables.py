"""Corpus table schemas, and helpers for reading the tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources.files import read_parquet

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "url_labels": {"url": "string", "blocked": "boolean"},
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, **optional: str
) -> DataFrame:
    """Read `<name>.parquet` with its declared schema. Any `optional` columns missing from the data are null."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name] | optional)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)

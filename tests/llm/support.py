"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    record listed cuts node key shard slot number digest rank text_hash words start end length offset ids count label
    signature component_id kept document item_id n_words n_tokens clean_text pii_spans grade toxic host rule verdict
    scores row rest pair pairs links groups n_a n_best cell vector group point cluster distance
""".split()


def generate_prose(n_words: int, seed: int | str = 0) -> str:
    """Generate text from random words, with eight words per sentence and five sentences per line."""
    rng = Random(seed)
    separators = [
        " " if (i + 1) % 8 else ". " if (i + 1) % 40 else ".\n"
        for i in range(n_words - 1)
    ] + ["."]
    return "".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 9))) + sep
        for sep in separators
    )


LONG_TEXT = generate_prose(60_000, "long")
REPEATED_TEXT = generate_prose(40, "repeated")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, LONG_TEXT),
    (5, REPEATED_TEXT),
    (5, REPEATED_TEXT),
    (6, REPEATED_TEXT),
    (None, generate_prose(30, "no id")),
    (None, None),
]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def documents(spark, rows, clashing=False, partitions=2):
    docs_df = make_df(spark, "doc_id bigint, text string", list(rows)).repartition(
        partitions
    )
    return with_conflicting_columns(docs_df) if clashing else docs_df


def embeddings(spark, rows, partitions=3, component=pa.float32()):
    """Create a DataFrame of (vec_id, embedding, label), plus the conflicting columns."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(component), "label": pa.int32()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(partitions).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name != "label"}
    )


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(query).to_arrow_table()


def assert_preserves_rows_and_columns(result_df, output_cols):
    """Assert that the edge-case corpus keeps all its rows, and that extra columns not in `output_cols` are unchanged."""
    passthrough_cols = [name for name in CONFLICTING_COLUMNS if name not in output_cols]
    assert len(result_df.columns) == len(set(result_df.columns))
    assert [set(row) for row in result_df.select(passthrough_cols).collect()] == [
        {"mine"}
    ] * len(EDGE_CASE_ROWS)

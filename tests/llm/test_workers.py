import pyarrow as pa
import pyarrow.compute as pc
import pytest

from gridtally.llm.ragged import MEGABYTE
from gridtally.llm.workers import map_batches, map_texts
from tests.support import collect_sorted

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def no_chosen_batch_size(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def collect_batch_sizes(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    return [
        size
        for (size,) in collect_sorted(
            map_batches(texts_df, measure_batches, "size long")
        )
    ]


def test_limits_default_batch_size_without_data_loss(spark):
    sizes = collect_batch_sizes(spark)
    assert sum(sizes) == 20_000_000 and max(sizes) <= 4 * MEGABYTE + 100_000


def test_respects_configured_batch_size(spark):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "64m")
    assert collect_batch_sizes(spark) == [20_000_000]


def test_text_larger_than_batch_limit_is_not_truncated(spark):
    docs = spark.range(0, 3, 1, 1).selectExpr(
        "id", "repeat('x', int(id) * 5000000) AS text"
    )
    sizes_df = docs.withColumn(
        "size",
        map_texts(docs, lambda texts: pc.binary_length(texts).cast("int64"), "long"),
    )
    assert collect_sorted(sizes_df, "id", "size") == [
        (0, 0),
        (1, 5_000_000),
        (2, 10_000_000),
    ]

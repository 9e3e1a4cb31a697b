"""Test the built-in queries on null or empty text and at boundary values."""

import pytest

from gridtally.llm import queries
from tests.llm.brute_force import sha256
from tests.llm.support import documents
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edges")
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(["the"] * 4096)),
        (4, " ".join(["the"] * 4097)),
    ]
    documents(spark, rows, clashing=True).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_shard_manifest_treats_null_text_as_empty(spark, folder):
    assert collect_sorted(
        queries.shard_manifest(spark, folder), "doc_id", "size", "text_crc32"
    )[:2] == [(1, 1, 0), (2, 1, 0)]


def test_pii_report_hashes_empty_span_list_for_null_text(spark, folder):
    assert collect_sorted(queries.pii_report(spark, folder))[:2] == [
        (n, 0, 0, 0, 0, sha256([]), "") for n in (1, 2)
    ]


def test_token_count_report_flags_only_texts_exceeding_limit(spark, folder):
    expected = [
        (1, 0, 0, False),
        (2, 0, 0, False),
        (3, 16_383, 4096, False),
        (4, 16_387, 4097, True),
    ]
    assert collect_sorted(queries.token_count_report(spark, folder)) == expected

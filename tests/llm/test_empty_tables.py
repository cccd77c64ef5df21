"""Every corpus query over tables without rows."""

import pytest
from conftest import data_dir

from grimoire.llm import queries
from grimoire.llm.fixity import audit
from grimoire.sources.tables import table_path

QUERIES = {
    "license_notices", "document_quality", "repeated_passages", "encoded_documents", "toxic_documents", "benchmark_leaks",
    "nearest_vectors", "similar_documents", "tokenized_corpus",
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark", "embeddings"):
        spark.read.parquet(table_path(data_dir("sf0.001"), name)).limit(0).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_rows_give_no_rows(spark, empty, name):
    assert getattr(queries, name)(spark, empty).collect() == []


def test_two_empty_archives_are_equal(spark):
    none = spark.createDataFrame([], "offset long, text string")
    assert audit(none, none, "offset", ["text"]).collect() == []

"""The corpus pipeline keeps clean documents and drops or cleans the others."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from shopstream.sources.tables import table_path


def test_stages_return_documents_until_the_last(spark, sf_small):
    docs = spark.read.parquet(table_path(sf_small, "documents"))
    columns, before = docs.columns, docs.count()
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == columns
        assert 0 < docs.count() <= before
    encoded = run(spark, sf_small)
    assert encoded.count() == docs.count() and encoded.where("NOT round_trip").isEmpty()

"""The whole pipeline over a small table with nulls, repeated rows and repeated texts."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from farewatch.sources.tables import read_table


def test_every_kept_document_is_packed_whole(spark, odd):
    pieces = corpus_pipeline.run(spark, odd).cache()
    known = read_table(spark, odd, "documents").select("doc_id").distinct()
    assert pieces.count() > 0
    assert pieces.join(known, "doc_id", "left_anti").count() == 0
    packed = pieces.groupBy("doc_id").agg(F.sum("length").alias("packed"), F.max("doc_tokens").alias("tokens"))
    assert packed.where("packed != tokens").count() == 0

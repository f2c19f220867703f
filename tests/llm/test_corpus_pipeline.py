import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        if i < 4:
            assert docs.columns == columns, name
            assert n * 0.5 < docs.count() <= n, name
            kept = docs.select("doc_id").distinct()
    assert docs.select("doc_id").distinct().exceptAll(kept).count() == 0
    assert docs.agg(F.countDistinct("doc_id")).first()[0] == kept.count()

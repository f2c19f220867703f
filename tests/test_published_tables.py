"""Published tables keep their layout: joining two of them on the device moves no rows."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from hearthlink.plans.identities import publish_device_tables


@pytest.fixture
def database(spark):
    name = f"devices_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_join_of_published_tables_needs_no_shuffle(spark, tmp_path, database):
    graph = [(f"d{i % 70}", f"i{i}") for i in range(200)]
    spark.createDataFrame(graph, "device_id string, ip string").write.parquet(f"{tmp_path}/graph")
    spark.createDataFrame([(f"d{i}", f"v{i // 2}") for i in range(60)], "device_id string, viewer_id string") \
        .write.parquet(f"{tmp_path}/viewer_identities")
    names = publish_device_tables(spark, str(tmp_path), database, buckets=4)
    assert names == [f"{database}.graph", f"{database}.viewer_identities"]
    left, right = (spark.table(n) for n in names)
    joined = left.hint("merge").join(right, "device_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == sum(int(d[1:]) < 60 for d, _ in graph)
    with pytest.raises(AnalysisException):
        publish_device_tables(spark, str(tmp_path), database, buckets=4)

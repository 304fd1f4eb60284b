from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from crosstally import Feeds
from crosstally.sources import folders
from crosstally.sources.schemas import SchemaError
from crosstally.sources.scratch import materialize
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("read", [Feeds.read, Feeds.stream])
def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path, read):
    spark.range(1).toDF("email").write.parquet(
        str(tmp_path / "alert_recipients.parquet")
    )
    expected_error = (
        "email should be string but is bigint; team should be string but is missing"
    )
    with pytest.raises(SchemaError, match=expected_error):
        read(Feeds(spark, tmp_path), "alert_recipients")


def test_allows_extra_columns(spark, tmp_path, rows):
    recipients_df = rows.recipients("a@x.example").select(
        lit(1).alias("floor"), "team", "email"
    )
    recipients_df.write.parquet(str(tmp_path / "alert_recipients.parquet"))
    feeds = Feeds(spark, tmp_path)
    assert feeds.recipients.columns == ["email", "team"]
    assert feeds.raw("alert_recipients").columns == ["floor", "team", "email"]


def test_reads_feed_from_catalog_table(spark, tmp_path, rows):
    recipients_df = rows.recipients("a@x.example").withColumn("floor", lit(1))
    recipients_df.write.option("path", str(tmp_path / "people")).saveAsTable("people")
    try:
        feeds = Feeds(
            spark, tables={"alert_recipients": "people", "view_registry": "people"}
        )
        assert_same_rows(feeds.recipients, [("a@x.example", None)])
        stream_df = feeds.stream("alert_recipients")
        assert stream_df.isStreaming and stream_df.columns == ["email", "team"]
        with pytest.raises(SchemaError, match="view_id"):
            feeds.read("view_registry")
        with pytest.raises(ValueError, match="Neither a folder nor a table"):
            feeds.read("crm_export")
    finally:
        spark.sql("DROP TABLE people")


def test_rejects_table_mapping_for_unknown_feed(spark):
    with pytest.raises(ValueError, match="No such feeds"):
        Feeds(spark, tables={"crm": "sales.crm"})


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        folders.get_checkpoint_dir(spark) in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert folders.get_checkpoint_dir(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_dir(mock_spark)

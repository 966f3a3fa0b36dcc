"""Tests for table publishing: schema rules, failed writes, partitioning and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rentlake.storage import appending, catalog, scratch
from rentlake.storage.lakehouse import Lakehouse, Table
from rentlake.storage.schema_rules import SchemaMismatchError, SchemaRule
from tests.comparing import assert_rows_equal
from tests.making import reopen_lakehouse

PRICES = Table("silver", "prices")
STRICT_PRICES = Table("silver", "prices", SchemaRule.STRICT)
MERGED_PRICES = Table("silver", "prices", SchemaRule.MERGE)
PARTITIONED_PRICES = Table("silver", "prices", partition_by="id")


@pytest.fixture
def prices(spark):
    return spark.createDataFrame([(10, 1), (20, 2)], "price int, id int")


def test_strict_rule_ignores_column_order_and_case(lake, prices):
    lake.publish(STRICT_PRICES, prices)
    published_df = lake.publish(
        STRICT_PRICES, prices.filter("id = 1").select("ID", "price")
    )
    assert published_df.columns == ["price", "id"]
    assert_rows_equal(published_df, [(10, 1)])


@pytest.mark.parametrize(
    ("table", "columns", "complaint"),
    [
        (
            STRICT_PRICES,
            ["string(price) AS price", "id"],
            "column price is int, not string",
        ),
        (STRICT_PRICES, ["price", "id", "1 AS extra"], "column extra is new"),
        (STRICT_PRICES, ["price"], "column id is missing"),
        (MERGED_PRICES, ["bigint(id) AS id"], "column id is int, not bigint"),
    ],
)
def test_schema_mismatch_reports_column_and_leaves_table_unchanged(
    lake, prices, table, columns, complaint
):
    lake.publish(table, prices)
    with pytest.raises(SchemaMismatchError, match=complaint):
        reopen_lakehouse(lake).publish(table, prices.selectExpr(*columns))
    assert lake.read(table).dtypes == prices.dtypes
    assert_rows_equal(lake.read(table), prices)


def test_merge_rule_keeps_old_columns_and_appends_new_ones(spark, lake, prices):
    lake.publish(MERGED_PRICES, prices)
    lake.publish(
        MERGED_PRICES, spark.createDataFrame([("x", 3)], "`a.b (c)` string, ID int")
    )
    published_df = spark.table(lake.name(MERGED_PRICES))
    assert published_df.dtypes == [
        ("price", "int"),
        ("id", "int"),
        ("a.b (c)", "string"),
    ]
    assert_rows_equal(published_df, [(None, 3, "x")])


def test_replace_rule_overwrites_schema_and_data_of_previously_read_table(
    spark, lake, prices
):
    lake.publish(PRICES, prices)
    assert spark.table(lake.name(PRICES)).count() == 2
    lake.publish(PRICES, spark.createDataFrame([("cheap",)], "price string"))
    assert_rows_equal(spark.sql(f"SELECT * FROM {lake.name(PRICES)}"), [("cheap",)])


def test_self_overwrite_preserves_reader_snapshot(lake, prices):
    snapshot_df = lake.publish(PRICES, prices)
    assert_rows_equal(
        lake.publish(PRICES, snapshot_df.withColumn("price", F.col("price") + 1)),
        [(11, 1), (21, 2)],
    )
    assert_rows_equal(snapshot_df, prices)


@pytest.mark.parametrize("table", [PRICES, PARTITIONED_PRICES])
def test_failed_write_is_not_visible_to_readers(spark, lake, prices, table):
    lake.publish(table, prices)
    failing_price = F.when(F.col("id") == 2, F.raise_error("disk on fire")).otherwise(0)
    with pytest.raises(Exception, match="disk on fire"):
        lake.publish(table, prices.withColumn("price", failing_price))
    assert_rows_equal(spark.table(lake.name(table)), prices)
    assert_rows_equal(reopen_lakehouse(lake).read(table), prices)
    assert_rows_equal(lake.publish(table, prices.filter("id = 2")), [(20, 2)])


def test_replace_partitions_does_not_rewrite_other_partitions(spark, lake, prices):
    def get_partition_files():
        return dict(
            lake.read(PARTITIONED_PRICES).select("id", F.input_file_name()).collect()
        )

    lake.publish(PARTITIONED_PRICES, prices, loaded="first")
    files_before = get_partition_files()
    lake.replace_partitions(
        PARTITIONED_PRICES,
        spark.createDataFrame([(21, 2), (30, 3)], prices.schema),
        merged="second",
    )
    assert get_partition_files()[1] == files_before[1]
    assert_rows_equal(lake.read(PARTITIONED_PRICES), [(10, 1), (21, 2), (30, 3)])
    assert_rows_equal(
        reopen_lakehouse(lake).read(PARTITIONED_PRICES), lake.read(PARTITIONED_PRICES)
    )
    assert lake.notes(PARTITIONED_PRICES) == {"loaded": "first", "merged": "second"}


def test_partitioning_can_be_added_and_removed(lake, prices):
    lake.publish(PRICES, prices)
    assert_rows_equal(lake.publish(PARTITIONED_PRICES, prices), prices)
    assert_rows_equal(reopen_lakehouse(lake).read(*lake.tables()), prices)
    lake.publish(PARTITIONED_PRICES, prices.limit(0))
    assert_rows_equal(lake.publish(PRICES, prices), prices)


def test_replace_partitions_recovers_from_interrupted_swap(
    spark, lake, prices, monkeypatch
):
    def swap_and_crash(*args):
        monkeypatch.undo()
        catalog.point_partitions(*args)
        raise RuntimeError("power cut")

    lake.publish(PARTITIONED_PRICES, prices)
    monkeypatch.setattr(catalog, "point_partitions", swap_and_crash)
    with pytest.raises(RuntimeError, match="power cut"):
        lake.replace_partitions(
            PARTITIONED_PRICES, spark.createDataFrame([(30, 3)], prices.schema)
        )
    published_df = lake.replace_partitions(
        PARTITIONED_PRICES, spark.createDataFrame([(31, 3)], prices.schema)
    )
    assert_rows_equal(published_df, [(10, 1), (20, 2), (31, 3)])


@pytest.mark.parametrize("table", [PRICES, PARTITIONED_PRICES])
def test_read_does_not_modify_up_to_date_catalog_entry(
    spark, lake, prices, table, monkeypatch
):
    lake.publish(table, prices)
    for function_name in ("unregister", "register", "point_table", "point_partitions"):
        monkeypatch.delattr(catalog, function_name)
    assert_rows_equal(Lakehouse(spark, lake.root, lake.prefix).read(table), prices)


@pytest.mark.parametrize("table", [PRICES, PARTITIONED_PRICES])
def test_read_preserves_catalog_entry_owned_by_another_root(spark, lake, prices, table):
    other_lake = Lakehouse(spark, f"{lake.root}-trial", lake.prefix)
    other_lake.publish(table, prices.filter("id = 1"))
    lake.publish(table, prices)
    assert_rows_equal(other_lake.read(table), [(10, 1)])
    assert_rows_equal(spark.table(lake.name(table)), prices)


def test_append_batch_compacts_partitions_and_is_idempotent(spark, lake, monkeypatch):
    monkeypatch.setattr(appending, "_MERGED_AT_ONCE", 2)
    table = Table("bronze", "numbers", partition_by=appending.BATCH_ID_COLUMN)
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 8):
        appending.append_batch(
            lake, table, spark.range(batch_id, batch_id + 1, 1, 1), batch_id
        )
    assert lake.current(table).partitions.keys() == {"7", "8"}
    assert_rows_equal(lake.read(table).select("id"), zip(range(9)))


def test_only_directories_without_live_rows_are_superseded(lake, prices):
    lake.publish(PARTITIONED_PRICES, prices)
    initial_location = lake.location(
        PARTITIONED_PRICES, lake.current(PARTITIONED_PRICES)
    )
    lake.replace_partitions(PARTITIONED_PRICES, prices.filter("id = 1"))
    assert lake.superseded(PARTITIONED_PRICES) == []
    lake.replace_partitions(PARTITIONED_PRICES, prices.filter("id = 2"))
    assert lake.superseded(PARTITIONED_PRICES) == [initial_location]
    assert Path(urlparse(initial_location).path).exists()


def test_table_is_registered_as_external_at_its_location(spark, tmp_path, prices):
    lake = Lakehouse(spark, str(tmp_path / "the team's lake"), prefix="quoted_")
    assert_rows_equal(lake.publish(PRICES, prices), prices)
    assert_rows_equal(
        lake.publish(Table("gold", "by_id", partition_by="id"), prices), prices
    )
    table_metadata = {
        row.col_name: row.data_type
        for row in spark.sql("DESCRIBE EXTENDED quoted_silver.prices").collect()
    }
    assert table_metadata["Type"] == "EXTERNAL"
    assert table_metadata["Location"].endswith(
        f"lake/silver/prices/{lake.current(PRICES).folder}"
    )


def test_existing_managed_table_is_not_replaced(spark, lake, prices):
    lake.create_schemas()
    prices.write.saveAsTable(lake.name(PRICES))
    lake.create_schemas()
    with pytest.raises(ValueError, match="not an external table"):
        lake.publish(PRICES, prices.select("id"))
    assert_rows_equal(spark.table(lake.name(PRICES)), prices)


def test_reading_unpublished_table_raises(lake):
    with pytest.raises(LookupError, match="has not been published"):
        lake.read(PRICES)


def test_materialize_writes_to_checkpoint_dir(spark, prices):
    materialized_df = scratch.materialize(prices)
    assert_rows_equal(materialized_df, prices)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.application_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_is_not_modified():
    context = SimpleNamespace(
        master="local[2]", applicationId="local-1", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        scratch.application_folder(session) == scratch.application_folder(session)
        and not session.conf
    )

"""Test that warehouse writes keep tables consistent across job failures and retries."""

import pytest
from pyspark.errors import PySparkException

from callcast.sources.folders import Folder
from callcast.sources.publishing import TableEntry
from callcast.sources.warehouse import Warehouse
from tests.compare import get_input_files, collect_sorted_rows, collect_sorted_values
from tests.stops import inject_failure_at_each_call


def make_failing_df(spark):
    """Return a DataFrame whose evaluation fails in one task and succeeds in the others."""
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('stopped'), id) AS id", "1 AS part"
    )


def keyed(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string, part int")


def test_missing_namespace_is_created_at_given_location(spark, tmp_path):
    warehouse_dir = tmp_path / "the city's tables"
    warehouse = Warehouse(spark, "spark_catalog.placed_city", str(warehouse_dir))
    warehouse.append("numbers", spark.range(2))
    warehouse.append("numbers", warehouse.replace("more", spark.range(2, 3)))

    assert collect_sorted_values(
        spark.sql("SELECT * FROM placed_city.numbers"), "id"
    ) == [0, 1, 2]
    assert list((warehouse_dir / "numbers").rglob("*.parquet"))


def test_replace_publishes_new_data_without_affecting_existing_readers(
    spark, warehouse
):
    previous_df = warehouse.replace("numbers", spark.range(2))
    warehouse.replace("numbers", spark.range(5, 6))

    assert collect_sorted_values(warehouse.read("numbers"), "id") == [5]
    assert collect_sorted_values(previous_df, "id") == [0, 1]
    assert warehouse.replace("numbers", keyed(spark, (1, "a", 1)), "part").columns == [
        "key",
        "value",
        "part",
    ]


@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.append])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    write(warehouse, "numbers", spark.range(2).selectExpr("id", "1 AS part"))
    with pytest.raises(PySparkException):
        write(warehouse, "numbers", make_failing_df(spark))

    assert collect_sorted_values(
        Warehouse(spark, warehouse.namespace).read("numbers"), "id"
    ) == [0, 1]


def test_failed_audit_prevents_publishing(spark, warehouse):
    def fail_audit(staged_df):
        raise RuntimeError(f"{staged_df.count()} rows")

    with pytest.raises(RuntimeError, match="3 rows"):
        warehouse.replace("numbers", spark.range(3), audit=fail_audit)
    assert not warehouse.exists("numbers")


def test_empty_batch_does_not_create_table(spark, warehouse):
    assert warehouse.append("numbers", spark.range(0)).row_count == 0
    assert not warehouse.exists("numbers")


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    row_counts = [
        warehouse.append("numbers", spark.range(2), batch_id).row_count
        for batch_id in (0, 0, 1)
    ]
    assert row_counts == [2, 0, 2]
    assert warehouse.read("numbers").count() == 4


def test_append_adds_new_columns_but_rejects_type_changes(spark, warehouse):
    warehouse.append("numbers", spark.range(1))
    warehouse.append("numbers", spark.range(1, 2).selectExpr("'new' AS note", "id"))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0, None), (1, "new")]

    with pytest.raises(ValueError, match="id:bigint"):
        warehouse.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.replace(
        "keyed",
        keyed(spark, (1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "d", None)),
        "part",
    )
    unaffected_files = [
        file for file in get_input_files(warehouse.read("keyed")) if "part=2" in file
    ]

    warehouse.upsert(
        "keyed", keyed(spark, (1, "A", 1), (4, "D", None), (5, "E", 3)), ["key"], "part"
    )

    assert collect_sorted_values(warehouse.read("keyed"), "value") == [
        "A",
        "D",
        "E",
        "b",
        "c",
    ]
    assert unaffected_files and set(unaffected_files) < set(
        get_input_files(warehouse.read("keyed"))
    )


def test_replace_partitions_with_empty_df_clears_partition(spark, warehouse):
    warehouse.replace("keyed", keyed(spark, (1, "a", 1), (2, "b", 2)), "part")
    warehouse.replace_partitions("keyed", keyed(spark), "part", [1])
    assert collect_sorted_values(warehouse.read("keyed"), "value") == ["b"]


def test_replace_partitions_is_atomic_when_any_statement_fails(spark, warehouse):
    old_rows = [(1, "a", 1), (2, "b", 2), (3, "c", None)]
    new_rows = [(1, "a", 4), (2, "b", 2), (3, "C", None)]
    warehouse.replace("keyed", keyed(spark, *new_rows), "part")
    warehouse.replace("keyed", keyed(spark, *old_rows), "part")

    def replace_partitions():
        warehouse.replace_partitions(
            "keyed", keyed(spark, new_rows[0], new_rows[2]), "part", [1, 4, None]
        )

    snapshots = [
        collect_sorted_rows(warehouse.read("keyed"))
        for _ in inject_failure_at_each_call(TableEntry, "_run", replace_partitions)
    ]
    assert snapshots and all(rows in (old_rows, new_rows) for rows in snapshots)
    replace_partitions()
    assert collect_sorted_rows(warehouse.read("keyed")) == new_rows


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_append_to_plain_spark_table_is_idempotent_across_failures(
    spark, warehouse, partition_by
):
    keyed(spark, (1, "a", 1)).write.saveAsTable(
        warehouse.qualified("theirs"), partitionBy=partition_by
    )
    batch_df = keyed(spark, (2, "b", 1), (3, "c", 2), (4, "d", None)).selectExpr(
        "'new' AS note", "*"
    )

    def append_batch():
        warehouse.append("theirs", batch_df, batch=1, along={"ledger": spark.range(1)})

    assert len(list(inject_failure_at_each_call(Folder, "move_to", append_batch))) > 3
    assert collect_sorted_rows(
        spark.table(warehouse.qualified("theirs")).select("key", "part", "note")
    ) == [
        (1, 1, None),
        (2, 1, "new"),
        (3, 2, "new"),
        (4, None, "new"),
    ]
    assert warehouse.read("ledger").count() == 1


def test_init_raises_when_existing_tables_are_missing_from_catalog(spark, warehouse):
    warehouse.append("numbers", spark.range(1))
    spark.sql(f"DROP TABLE {warehouse.qualified('numbers')}")
    with pytest.raises(RuntimeError, match="has lost"):
        Warehouse(spark, warehouse.namespace)


def test_unused_folders_returns_only_unreferenced_folders(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    warehouse.replace("numbers", spark.range(2))
    warehouse.replace("keyed", keyed(spark, (1, "a", 1), (2, "b", 2)), "part")
    warehouse.upsert("keyed", keyed(spark, (1, "x", 1)), ["key"], "part")

    unused_folders = warehouse.unused_folders()

    referenced_files = [
        file
        for table_name in ("numbers", "keyed")
        for file in get_input_files(warehouse.read(table_name))
    ]
    assert len(unused_folders) == 2
    assert not any(
        folder.removeprefix("file:") in file
        for folder in unused_folders
        for file in referenced_files
    )


def test_replace_rejects_table_created_by_another_tool(spark, warehouse):
    spark.range(2).write.saveAsTable(warehouse.qualified("theirs"))
    with pytest.raises(ValueError, match="another tool"):
        warehouse.replace("theirs", spark.range(5))
    assert collect_sorted_values(warehouse.read("theirs"), "id") == [0, 1]
    assert warehouse.unused_folders() == []


def test_unused_folders_ignores_unrelated_directories(spark, tmp_path):
    (tmp_path / "reports" / "2024").mkdir(parents=True)
    assert Warehouse(spark, "city_beside_reports", str(tmp_path)).unused_folders() == []

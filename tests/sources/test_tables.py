from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from crosstally.sources.schemas import SchemaError
from crosstally.sources.tables import (
    MissingTableError,
    Table,
    TableSpec,
    partition_by_column,
    partition_by_month,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_job_ids
from tests.support.rows import day

COLUMNS = {"date": "date", "key": "string", "n": "bigint"}
STORED_ROWS = [
    (day(0), "a", 1),
    (day(0), "a", 1),
    (day(1), "b", 2),
    (day(40), "c", 3),
    (None, "d", 4),
]


def inject_failure(df):
    error = raise_error(lit("disk on fire"))
    return df.withColumn("n", when(col("key") == "c", error).otherwise(0))


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table(TableSpec("counts", COLUMNS, [partition_by_column("date")]))
    table.create(rows.of(COLUMNS, STORED_ROWS))
    return table


def test_append_matches_columns_by_name_and_casts_them(table, rows):
    table.append(
        rows.of({"n": "int", "key": "string", "date": "date"}, [(9, "z", day(0))])
    )
    assert table.read().dtypes == list(COLUMNS.items())
    assert_same_rows(table.read(), [*STORED_ROWS, (day(0), "z", 9)])


def test_append_requires_existing_table_and_matching_columns(warehouse, table):
    with pytest.raises(MissingTableError):
        warehouse.table(TableSpec("absent", COLUMNS)).append(table.read())
    with pytest.raises(SchemaError, match=r"\['m', 'n'\]"):
        table.append(table.read().withColumnRenamed("n", "m"))


def test_create_preserves_existing_rows(table, rows):
    table.create(rows.of(COLUMNS, [(day(0), "z", 9)]))
    assert_same_rows(table.read(), STORED_ROWS)


def test_load_new_inserts_all_rows_for_new_keys_and_skips_existing_keys(table, rows):
    new_rows = [(None, "a", 5), (None, "a", 5)]
    for _ in range(2):
        table.load_new(
            rows.of(COLUMNS, [(day(0), "a", 9), (None, "d", 9), *new_rows]),
            ["date", "key"],
        )
        assert_same_rows(table.read(), STORED_ROWS + new_rows)


def test_empty_initial_load_sets_schema(warehouse, rows):
    table = warehouse.table(TableSpec("loaded"))
    table.load(rows.of(COLUMNS, []))
    table.load(rows.of(COLUMNS, STORED_ROWS).select("n", "date", "key"))
    assert_same_rows(table.read(), STORED_ROWS)


@pytest.mark.parametrize("records", [[(day(1), "z", 9)], []])
def test_replace_overwrites_all_existing_rows(table, rows, records):
    table.replace(rows.of(COLUMNS, records))
    assert_same_rows(table.read(), records)


def test_replace_partitions_clears_partitions_without_new_rows(table, rows):
    table.replace_partitions(
        rows.of(COLUMNS, [(day(1), "z", 9)]), [day(0), day(1), day(2)]
    )
    assert_same_rows(table.read(), [(day(1), "z", 9), *STORED_ROWS[3:]])
    assert_same_rows(table.read_partitions([day(0), day(2), None]), STORED_ROWS[4:])
    assert table.read_partitions([day(2)]).dtypes == list(COLUMNS.items())


@pytest.mark.parametrize("name", ["", "..", "a/../..", "*"])
def test_rejects_unsafe_path_components(warehouse, table, name):
    with pytest.raises(ValueError, match="cannot name a folder"):
        warehouse.table(TableSpec(name))
    with pytest.raises(ValueError, match="cannot name a folder"):
        warehouse.export_folder(name)
    with pytest.raises(ValueError, match="cannot name a folder"):
        table.read_partitions([name])


def test_failed_write_raises_and_preserves_existing_rows(table):
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(inject_failure(table.read()))
    assert_same_rows(table.read(), STORED_ROWS)


@pytest.mark.parametrize(
    "spec", [TableSpec("new"), TableSpec("new", COLUMNS, [partition_by_column("date")])]
)
def test_failed_initial_load_creates_no_table_and_can_be_retried(
    warehouse, table, spec
):
    new_table = warehouse.table(replace(spec, rebalance=False))
    with pytest.raises(Exception, match="disk on fire"):
        new_table.load(inject_failure(table.read()))
    assert not new_table.exists()
    new_table.load(table.read())
    assert_same_rows(new_table.read(), STORED_ROWS)


@pytest.mark.parametrize("write", [Table.load, Table.replace])
def test_creates_table_from_empty_dataframe(warehouse, rows, write):
    table = warehouse.table(TableSpec("empty", COLUMNS, [partition_by_column("date")]))
    write(table, rows.of(COLUMNS, []))
    assert table.read().isEmpty()


def test_upsert_rewrites_only_affected_partitions(warehouse, rows):
    table = warehouse.table(TableSpec("monthly", COLUMNS, [partition_by_month("date")]))
    table.load(rows.of(COLUMNS, STORED_ROWS))
    april_partition = Path(table.path, "month=2024-04-01")
    april_files = set(april_partition.iterdir())
    updates = [(day(0), "a", 7), (day(2), "new", 8)]
    for _ in range(2):
        table.upsert(rows.of(COLUMNS, updates), ["date", "key"])
        assert_same_rows(table.read(), updates + STORED_ROWS[2:])
    assert set(april_partition.iterdir()) == april_files


def test_cleared_partitions_trigger_no_extra_jobs_until_repopulated(spark, table, rows):
    single_day_df = rows.of(COLUMNS, STORED_ROWS[:1])
    table.replace(single_day_df)
    baseline_job_ids = get_job_ids(
        spark, lambda: table.replace_partitions(single_day_df, [day(0)])
    )
    assert len(get_job_ids(spark, lambda: table.replace(single_day_df))) == len(
        baseline_job_ids
    )
    assert table.filled_partitions() == [str(day(0))]

    table.append(rows.of(COLUMNS, STORED_ROWS[2:3]))
    assert sorted(table.filled_partitions()) == [str(day(0)), str(day(1))]
    table.replace(single_day_df)
    assert_same_rows(table.read(), STORED_ROWS[:1])


def test_replace_changed_rewrites_only_changed_partitions(table, rows):
    original_files = set(table.read().inputFiles())
    for _ in range(2):
        table.replace_changed(rows.of(COLUMNS, [*STORED_ROWS[1:4], (None, "d", 5)]))
        assert_same_rows(table.read(), [*STORED_ROWS[1:4], (None, "d", 5)])
    unchanged_partitions = {
        Path(file).parent.name
        for file in original_files & set(table.read().inputFiles())
    }
    assert unchanged_partitions == {f"date={day(1)}", f"date={day(40)}"}

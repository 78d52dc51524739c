"""Tests for table storage, table maintenance and the shared checkpoint directory."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import make_df, collect_sorted_rows
from wardflow.operators import merge
from wardflow.operators.merge import WriteMetrics
from wardflow.sources.ledger import Ledger
from wardflow.sources.scratch import get_checkpoint_dir, staged

TABLE_SCHEMA = "id int, version int, part string"
ROWS = [(1, 1, "70+"), (2, 1, "70+"), (3, 1, "a b/c%"), (4, 1, None)]


@pytest.fixture
def table(spark, lake):
    table = lake.table("some table", ["part"])
    table.overwrite(make_df(spark, TABLE_SCHEMA, ROWS))
    return table


def test_append_evolves_schema_without_rewriting_files(spark, table):
    original_files = set(table.read().inputFiles())
    table.append(make_df(spark, "note string, id int, part string", [("new", 5, None)]))
    assert collect_sorted_rows(table.read())[-2:] == [
        (4, 1, None, None),
        (5, None, None, "new"),
    ]
    assert original_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read(table.version(0))) == ROWS
    with pytest.raises(TypeError, match="id is stored as int"):
        table.append(make_df(spark, "id string, part string", []))


def test_rewrite_fails_after_concurrent_commit(spark, table):
    stale_version = table.version()
    table.append(make_df(spark, TABLE_SCHEMA, []))
    with pytest.raises(FileExistsError):
        table.rewrite(stale_version, [], make_df(spark, TABLE_SCHEMA, []))
    assert collect_sorted_rows(table.read()) == ROWS


def test_delete_can_empty_partition_without_rewriting_others(spark, table):
    unaffected_files = {
        file for file in table.read().inputFiles() if "70" in file.split("/")[-2]
    }
    delete_keys_df = make_df(spark, "id int", [(3,), (4,), (4,), (9,)])
    assert merge.delete_from(table, delete_keys_df, ["id"]) == WriteMetrics(4, 2, 0)
    assert collect_sorted_rows(table.read()) == ROWS[:2]
    assert set(table.read().inputFiles()) == unaffected_files
    assert len(table.unused_folders()) == 2
    assert merge.delete_from(table, delete_keys_df, ["id"]) == WriteMetrics(2, 0, 0)


def test_upsert_moves_row_between_partitions(spark, table):
    assert merge.upsert_into(
        table, make_df(spark, TABLE_SCHEMA, [(1, 2, None), (5, 1, "x")]), ["id"]
    ) == WriteMetrics(4, 1, 2)
    assert collect_sorted_rows(table.read()) == [(1, 2, None), *ROWS[1:], (5, 1, "x")]


def test_delete_does_not_modify_external_source_files(spark, lake, tmp_path):
    path = str(tmp_path / "history")
    make_df(spark, TABLE_SCHEMA, ROWS).write.parquet(path)
    lake.bronze.adopt(path, TABLE_SCHEMA)
    merge.delete_from(lake.bronze, make_df(spark, "id int", [(1,)]), ["id"])
    assert collect_sorted_rows(lake.bronze.read()) == ROWS[1:]
    assert collect_sorted_rows(spark.read.parquet(path)) == ROWS


def test_ledger_direct_reads_match_spark_reads(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), "note string, time timestamp_ntz")
    records = [
        {
            "note": "line\nbreak \N{LINE SEPARATOR} é",
            "time": datetime(2026, 1, 2, 3, 4, 5, 678901),
        }
    ]
    assert ledger.records() == []
    ledger.put_records(records)
    assert [row.asDict() for row in ledger.read().collect()] == records
    ledger.overwrite(ledger.read())
    assert ledger.records() == records
    assert (ledger.all_states().count(), ledger.unused_folders()) == (2, [])


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert staged_df.count() == 3
    assert not file.parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

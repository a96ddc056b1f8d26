"""Tests for table I/O, the shared scratch directory and the table store."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from clinicmart.runtime import scratch
from clinicmart.runtime.files import MissingInputError
from clinicmart.schemas import APPOINTMENTS_RAW
from clinicmart.sources.outputs import write_table, write_tables
from clinicmart.sources.store import FOLDERS_PER_TIER, TableStore
from clinicmart.sources.tables import read_path, read_table, read_tables
from tests.support import assert_same_rows, make_table, collect_tuples


def test_read_error_lists_all_missing_tables(spark, tiny_dir):
    with pytest.raises(MissingInputError, match="rooms, staff$"):
        read_tables(spark, tiny_dir, "rooms", "clinics", "staff")


@pytest.mark.parametrize("name", ["appointments_raw", "care_plans", "treatments"])
def test_csv_round_trip_preserves_values(spark, awkward_dir, tmp_path, name):
    df = read_table(spark, awkward_dir, name)
    assert_same_rows(
        collect_tuples(write_table(df, str(tmp_path), name)), collect_tuples(df)
    )
    assert_same_rows(
        collect_tuples(read_table(spark, str(tmp_path), name)), collect_tuples(df)
    )


def test_csv_output_has_header_and_empty_fields_for_nulls(spark, tmp_path):
    df = make_table(
        spark,
        "appointments",
        [{"appointment_day": datetime(2023, 4, 1, 9), "booking_note": 'a "b", c'}],
    )
    write_table(
        df.select("appointment_day", "age", "booking_note"), str(tmp_path), "log"
    )
    (part_file,) = (tmp_path / "log.csv").glob("*.csv")
    assert (
        part_file.read_text()
        == 'appointment_day,age,booking_note\n2023-04-01 09:00:00,,"a ""b"", c"\n'
    )


@pytest.mark.parametrize("whole_file_bytes", [2**30, 16])
def test_csv_read_maps_columns_by_name_and_numbers_rows_in_file_order(
    spark, tmp_path, whole_file_bytes
):
    header = " No-show ,Till,PatientId\n"
    (tmp_path / "b.csv").write_text(header + "No,z,3\n")
    (tmp_path / "a.csv").write_text(header + 'Yes,"x\ny",9.0\nNo,,n/a\n')
    df = read_path(spark, str(tmp_path), APPOINTMENTS_RAW, whole_file_bytes)
    assert df.columns == ["no_show", "Till", "patient_id", "row_ord"]
    assert_same_rows(
        collect_tuples(df),
        [("Yes", "x\ny", "9", 1), ("No", None, "n/a", 2), ("No", "z", "3", 3)],
    )


def test_csv_read_handles_bom_and_crlf_line_endings(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}clinic_id,clinic_name,capacity_chairs\r\nC1,"a\r\nb",4\r\n\r\nC2,,5\r\n'
    (tmp_path / "clinics.csv").write_bytes(text.encode())
    clinics = read_table(spark, str(tmp_path), "clinics")
    assert collect_tuples(clinics.select("clinic_id", "capacity_chairs")) == [
        ("C1", 4),
        ("C2", 5),
    ]
    assert clinics.first().clinic_name.splitlines() == ["a", "b"]


def test_rerun_overwrites_table_only_on_success(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    assert write_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    with pytest.raises(Exception, match="disk full"):
        write_table(
            spark.range(9).select(raise_error("disk full").cast("int")),
            str(tmp_path),
            "numbers",
        )
    assert read_table(spark, str(tmp_path), "numbers").count() == 2
    assert len(list((tmp_path / "_previous").iterdir())) == 1


def test_failed_multi_table_write_preserves_existing_tables(spark, tmp_path):
    write_tables({"first": spark.range(1), "second": spark.range(1)}, str(tmp_path))
    failing_df = spark.range(2).select(raise_error("disk full").cast("int"))
    with pytest.raises(Exception, match="disk full"):
        write_tables({"first": spark.range(2), "second": failing_df}, str(tmp_path))
    assert read_table(spark, str(tmp_path), "first").count() == 1


def test_write_replaces_output_in_other_format_but_not_unmanaged_file(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers", "parquet")
    write_table(spark.range(2), str(tmp_path), "numbers", "csv")
    assert read_table(spark, str(tmp_path), "numbers").count() == 2

    (tmp_path / "own.csv").write_text("mine\n")
    with pytest.raises(FileExistsError, match="own.csv"):
        write_table(spark.range(2), str(tmp_path), "own")
    assert (tmp_path / "own.csv").read_text() == "mine\n"


@pytest.mark.parametrize("whole_file_bytes", [2**30, 1])
def test_csv_read_fails_on_record_with_extra_fields(spark, tmp_path, whole_file_bytes):
    (tmp_path / "log.csv").write_text("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception, match="3,4"):
        read_path(spark, str(tmp_path / "log.csv"), {}, whole_file_bytes).collect()


def test_intermediate_results_use_configured_directory(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_session_does_not_fall_back_to_local_directory():
    spark_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(spark_stub)


def test_scratch_scope_drops_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
    assert not any(Path(path.removeprefix("file://")).exists() for path in scoped_files)
    assert unscoped_df.count() == 3


def make_append_update(spark, *ids):
    df = spark.range(100).where(col("id").isin(*ids))
    return lambda state: state.merge(
        "numbers", df, col("id") % 2, lambda old, new: old.unionByName(new)
    )


def test_update_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.apply("first", make_append_update(spark, 1, 2))
    assert not store.apply("first", make_append_update(spark, 1, 2))
    assert store.apply("second", make_append_update(spark, 3))

    before = store.state(changes_ago=1)
    after = store.state()
    assert_same_rows(collect_tuples(after.read("numbers")), [(1,), (2,), (3,)])
    assert_same_rows(collect_tuples(before.read("numbers")), [(1,), (2,)])
    assert before.parts("numbers")["0"] == after.parts("numbers")["0"]


def test_interrupted_update_is_not_committed(spark, tmp_path):
    def fail_after_writing(state):
        make_append_update(spark, 5)(state)
        state.append("log", spark.range(1))
        raise InterruptedError

    store = TableStore(spark, str(tmp_path))
    store.apply("first", make_append_update(spark, 1))
    with pytest.raises(InterruptedError):
        store.apply("second", fail_after_writing)
    assert collect_tuples(store.read("numbers")) == [(1,)]
    with pytest.raises(MissingInputError):
        store.read("log")

    (orphaned_dir,) = store.unused_folders()
    assert not any(orphaned_dir in path for path in store.read("numbers").inputFiles())
    assert store.apply("second", make_append_update(spark, 5))
    assert_same_rows(collect_tuples(store.read("numbers")), [(1,), (5,)])


def test_appended_folders_are_compacted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    num_appends = 2 * FOLDERS_PER_TIER + 1
    for batch_id in range(num_appends):
        df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        store.apply(str(batch_id), lambda state, df=df: state.append("log", df))
    assert len(store.state().parts("log")) == 3
    assert sorted(collect_tuples(store.read("log"))) == list(zip(range(num_appends)))

"""Tests that CSV parsing is consistent between whole-file and line-by-line reads."""

import csv
import gzip
import io
import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import size

from clinicmart.functions.dates import parse_time
from clinicmart.plans.enrichment.enrich import run_enrichment
from clinicmart.plans.marts.from_exports import run_exports_to_marts, with_first_record
from clinicmart.plans.marts.star_schema import run_mart_build
from clinicmart.runtime.literals import create_literal_table
from clinicmart.session import session_settings
from clinicmart.sources.landing import (
    MAX_RECORD_LINES,
    MAX_WHOLE_FILE_BYTES,
    Delivery,
    HiddenFileWarning,
)
from clinicmart.sources.tables import read_path
from tests.support import assert_same_rows, collect_tuples

RAW_HEADER = (
    "PatientId,AppointmentID,Gender,ScheduledDay,AppointmentDay,Age,Scholarship,No-show"
)

parametrize_read_modes = pytest.mark.parametrize(
    "whole_file_bytes", [MAX_WHOLE_FILE_BYTES, 1]
)


def write_files(base_dir, contents):
    for name, text in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(base_dir)


@parametrize_read_modes
def test_reads_each_file_once_using_its_own_header(spark, tmp_path, whole_file_bytes):
    contents = {
        "a.csv": 'x,y\n"",\nshort\n"one\r\ntwo",5 ft 11" tall\r\nlast,"q"""',
        "b.CSV": "y,x\nby,bx\n",
        "c.csv.gz": "x,y\ncx,cy\n",
        "d=1/same.csv": "x,y\n1x,1y\n",
        "d=a%2Fb+/same.csv": "x,y\n2x,2y\n",
        "d=1/_hidden.csv": "x,y\nhx,hy\n",
    }
    with pytest.warns(HiddenFileWarning, match="_hidden.csv"):
        df = read_path(
            spark,
            write_files(tmp_path, contents),
            {"row_ord": "bigint"},
            whole_file_bytes,
        )
    assert "rangepartitioning" not in df._jdf.queryExecution().toString()
    assert sorted(collect_tuples(df.select("row_ord", "x", "y", "d"))) == [
        (1, "", None, None),
        (2, "short", None, None),
        (3, "one\r\ntwo", '5 ft 11" tall', None),
        (4, "last", 'q"', None),
        (5, "bx", "by", None),
        (6, "cx", "cy", None),
        (7, "1x", "1y", "1"),
        (8, "2x", "2y", "a/b+"),
    ]


@parametrize_read_modes
def test_record_splitting_matches_python_csv_on_malformed_quotes(
    spark, tmp_path, whole_file_bytes
):
    # The file is intentionally malformed.
    text = "x\n" + "".join(random.Random(0).choices('"",\n\naa', k=30_000)) + 'a"a\n'
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        records_df = Delivery.from_path(
            spark, write_files(tmp_path, {"a.csv": text}), whole_file_bytes
        ).records()
        field_counts = [
            count
            for _, count in sorted(
                collect_tuples(records_df.select("record_no", size("cells")))
            )
        ]
    assert (
        len(field_counts) > 3000
        and field_counts
        == [len(row) for row in csv.reader(io.StringIO(text)) if row][1:]
    )


@parametrize_read_modes
def test_unterminated_quote_error_includes_file_name(spark, tmp_path, whole_file_bytes):
    input_dir = write_files(tmp_path, {"open.csv": 'x\n"' + "a\n" * MAX_RECORD_LINES})
    with pytest.raises(Exception, match="still open .* in open.csv"):
        read_path(spark, input_dir, {}, whole_file_bytes).collect()


def test_parses_additional_timestamp_formats(spark):
    expected = {
        "2023-04-29 22:00:00-05:00": datetime(2023, 4, 30, 3),
        "2023-03-12 02:30:00-00:30": datetime(2023, 3, 12, 3),
        "2023-04-29 00:00:00+05:30": datetime(2023, 4, 28, 18, 30),
        "31/12/2023": datetime(2023, 12, 31),
        "2023-04-29": datetime(2023, 4, 29),
        **dict.fromkeys(
            [
                "30/02/2023",
                "1/2/2023",
                "31/12/2023\n",
                "2023-04-29 22:00:00+24:00",
                "",
                None,
            ]
        ),
    }
    df = create_literal_table(spark, zip(expected), "text string")
    assert (
        dict(
            collect_tuples(
                df.select(
                    "text",
                    parse_time(
                        "text", formats=["yyyy-MM-dd HH:mm:ssXXX", "dd/MM/yyyy"]
                    ),
                )
            )
        )
        == expected
    )
    with pytest.raises(ValueError, match="needs yyyy"):
        parse_time("text", formats=["HH:mm"])


def test_marts_support_mixed_id_formats_and_timezone_offsets(spark, tmp_path):
    ids = ["93779.52927", "141724.16655", "P00001", "P00002", "17.0"]
    formats = ["yyyy-MM-dd HH:mm:ssXXX"]
    rows = (
        f"{patient},A{patient},F,2016-04-26 22:00:00-05:00,2016-04-29 00:00:00+00:00,30,0,No"
        for patient in ids
    )
    write_files(tmp_path, {"raw.csv": "\n".join([RAW_HEADER, *rows])})
    run_enrichment(
        spark,
        f"{tmp_path}/raw.csv",
        f"{tmp_path}/enriched",
        export_headers=True,
        time_formats=formats,
    )
    assert all(
        part.read_text().startswith(RAW_HEADER)
        for part in tmp_path.glob("enriched/appointments_enriched.csv/*.csv")
    )

    marts = run_mart_build(
        spark, f"{tmp_path}/enriched", f"{tmp_path}/marts", time_formats=formats
    ).tables
    assert_same_rows(
        collect_tuples(
            marts["dim_patients"].select("patient_id", "total_appointments")
        ),
        [(patient, 1) for patient in [*ids[:4], "17"]],
    )
    assert collect_tuples(
        marts["fact_appointments"]
        .select("is_first_visit", "booking_lead_days")
        .distinct()
    ) == [(1, 1)]


def test_exports_to_marts_preserves_ids_and_extra_columns(spark, tmp_path):
    contents = {
        "a.csv": "PatientId,AppointmentDay,No-show,email\n"
        "17.0,2024-01-05,Yes,own\n1,2,3,4,5\nP1,never,No,\n,2024-01-01,No,\n",
        "b.csv": "AppointmentDay,PatientId\n2024-01-01,17\n2024-01-02,4417.52\n",
    }
    tables = run_exports_to_marts(
        spark, write_files(tmp_path / "landing", contents), str(tmp_path / "out")
    ).tables
    patients_df = with_first_record(
        tables["dim_patients"], tables["appointments_enriched"]
    )
    assert_same_rows(
        collect_tuples(
            patients_df.select(
                "patient_id",
                "first_file_id",
                "first_record_no",
                "attended_visits",
                "recency_days",
            )
        ),
        [("17", 1, 1, 1, 0), ("P1", 1, 3, 1, None), ("4417.52", 2, 2, 1, 3)],
    )
    assert collect_tuples(tables["overlong_records"]) == [(1, "a.csv", 2, "1,2,3,4,5")]
    part_files = (tmp_path / "out" / "appointments_enriched.csv").glob("*.csv")
    assert ("17", "own") in [
        (row["PatientId"], row["extra_email"])
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]

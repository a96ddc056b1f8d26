"""Tests for ingestion, using Python's CSV reader as the reference implementation."""

import csv
import io
import re
from datetime import datetime
from decimal import Decimal

import pytest

from clinicmart.plans.ingestion import queries
from clinicmart.plans.ingestion.mart_exports import RejectedFilesError, run_export_load
from clinicmart.session import session_settings
from clinicmart.sources.landing import Delivery
from tests.awkward_tables import ENRICHED_BODIES, RAW_BODIES
from tests.support import assert_same_rows, read_stored_rows, collect_tuples

REQUIRED = "PatientId AppointmentID Gender ScheduledDay AppointmentDay Age Scholarship No-show".split()


def parse_file(body):
    header, *records = [row for row in csv.reader(open_lines(body)) if row] or [[]]
    return [name.strip(" ") for name in header], [
        [field.replace("\0", "\r") for field in row] for row in records
    ]


def open_lines(body):
    # Python's reader treats a bare carriage return as a record terminator, but ingestion treats it as data.
    return io.StringIO(
        re.sub("\r(?!\n)", "\0", (body or "").removeprefix("\N{BYTE ORDER MARK}")),
        newline="",
    )


def records_by_file(data_dir, folder):
    for file in read_stored_rows(data_dir, "export_files"):
        if file["folder"] == folder and file["file_name"].endswith(".csv"):
            header, records = parse_file(file["body"])
            valid_records = (
                (n, row)
                for n, row in enumerate(records, start=1)
                if len(row) <= len(header)
            )
            yield file["file_id"], {
                n: {
                    name: row[header.index(name)] or None for name in header[: len(row)]
                }
                for n, row in valid_records
            }


def number(text):
    return (
        Decimal(text)
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "")
        else None
    )


def whole(text, bits):
    value = number(text)
    limit = 2 ** (bits - 1)
    return (
        int(value)
        if value is not None and value == int(value) and -limit <= value < limit
        else None
    )


def time(text):
    for fmt in (
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%Y-%m-%d %H:%M:%SZ",
        "%Y-%m-%dT%H:%M:%SZ",
    ):
        try:
            parsed = datetime.strptime(text or "", fmt)
        except ValueError:
            continue
        return parsed if parsed.strftime(fmt) == text else None
    return None


def make_landing_folder(tmp_path, bodies):
    landing_dir = tmp_path / "landing area"
    landing_dir.mkdir()
    (landing_dir / "notes.txt").write_text("not,an,export\n1,2,3\n")
    for index, body in enumerate(bodies):
        (landing_dir / f"export {index}%é.csv").write_bytes((body or "").encode())
    return str(landing_dir)


def test_manifest_matches_reference_parser(spark, any_dir):
    expected, first_id_by_body = [], {}
    for file in sorted(
        read_stored_rows(any_dir, "export_files"), key=lambda file: file["file_id"]
    ):
        if not file["file_name"].endswith(".csv"):
            expected.append((file["file_id"], False, *[None] * 6))
            continue
        header, records = parse_file(file["body"])
        malformed_counts = sum(len(row) < len(header) for row in records), sum(
            len(row) > len(header) for row in records
        )
        missing = ",".join(name for name in REQUIRED if name not in header)
        expected.append(
            (
                file["file_id"],
                True,
                len(header),
                len(records),
                *malformed_counts,
                missing,
                first_id_by_body.get(file["body"]),
            )
        )
        if file["body"]:
            first_id_by_body.setdefault(file["body"], file["file_id"])
    assert_same_rows(collect_tuples(queries.export_manifest(spark, any_dir)), expected)


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    landing_dir = make_landing_folder(tmp_path, RAW_BODIES)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        split_df = Delivery.from_path(spark, landing_dir, max_whole_file_bytes=1).bind(
            {}
        )
        assert_same_rows(
            collect_tuples(split_df),
            collect_tuples(Delivery.from_path(spark, landing_dir).bind({})),
        )


def test_rejected_files_are_reported_and_optionally_fail_the_run(spark, tmp_path):
    landing_dir = make_landing_folder(tmp_path, ENRICHED_BODIES)
    result = run_export_load(spark, landing_dir, str(tmp_path / "lenient"))
    assert collect_tuples(result.reports["rejected_files"]) == [
        (2, "export 1%é.csv", 2, "scheduled_day", "31/12/2023")
    ]
    assert [row[:3] for row in collect_tuples(result.tables["overlong_records"])] == [
        (3, "export 2%é.csv", 1)
    ]
    assert "Till" in result.tables["appointments"].columns

    with pytest.raises(RejectedFilesError, match="31/12/2023"):
        run_export_load(
            spark, landing_dir, str(tmp_path / "strict"), fail_on_rejects=True
        )
    assert not (tmp_path / "strict" / "appointments.parquet").exists()

"""Parse raw CSV landing files, which may be malformed and may each have a different header.

Spark's CSV reader applies one header to all files, does not number records, and reads each multiline
file in a single task. This module splits each file into *blocks* of records, attaches the file's
header to each block, and repartitions the blocks across the cluster before parsing their fields.

Fields are delimited by commas and records by LF or CRLF. A field that starts with a double quote may
contain commas, doubled quotes and line breaks; a quote anywhere else is a literal. A leading byte-order
mark and empty lines are ignored. The same rules apply regardless of file size.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    floor,
    get,
    length,
    lit,
    map_filter,
    map_from_arrays,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    transform_values,
    trim,
    when,
)

from clinicmart.functions.base import literal_array, number_range
from clinicmart.operators.joins import broadcast_if_small, join_lookup
from clinicmart.operators.ordering import (
    OrderedRows,
    last_non_null,
    add_global_row_number,
    row_number,
    running_sum,
)
from clinicmart.runtime.files import Files, MissingInputError
from clinicmart.runtime.scratch import materialize

RECORDS_PER_BLOCK = 1024
MAX_WHOLE_FILE_BYTES = 64 * 2**20
# A record spanning more lines is assumed to have an unclosed quote and fails the read.
MAX_RECORD_LINES = 10_000
# An undeclared header gets its own column if at least 1 in N files has it. The rest go into OTHER_FIELDS.
RAREST_COLUMN = 10
OTHER_FIELDS = "other_fields"

# Possessive quantifiers prevent backtracking and recursion on long fields.
_QUOTED = r'"(?:[^"]++|"")*+'
_WHOLE_FIELD = rf'(?:{_QUOTED}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_WHOLE_FIELD}(?:,{_WHOLE_FIELD})*+"
_FIELD = rf',((?:{_QUOTED}"?+)?+[^,]*+)'
_ENDS_IN_QUOTES = rf'^(?:(?:{_QUOTED}"?+)?+[^,]*+,)*+{_QUOTED}\z'
_COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"
_BYTE_ORDER_MARK = "\ufeff"


class HiddenFileWarning(UserWarning):
    """A CSV file was skipped because Spark ignores names that start with a dot or an underscore."""


def is_csv_name(file_name: str = "file_name") -> Column:
    """Check whether the file name ends in ``.csv`` (case-sensitive)."""
    return col(file_name).endswith(".csv")


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Most records have no quotes and use a plain split."""
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def with_header(files: DataFrame, body: Column) -> DataFrame:
    """Add a ``header`` array of trimmed names from the first record. It is empty if the body is null or empty."""
    first_record = regexp_extract(
        body, rf"^{_BYTE_ORDER_MARK}?+(?:\r?\n)*+({_RECORD})", 1
    )
    return files.withColumn("header", first_record).withColumn(
        "header", _parse_header(col("header"))
    )


@dataclass(frozen=True)
class Delivery:
    """A set of CSV files.

    ``files`` has the columns ``file_id``, ``file_name`` and ``header``. ``blocks`` has ``file_id``,
    ``header``, a zero-based ``block`` index and that block's ``records``.
    """

    files: DataFrame
    blocks: DataFrame

    @classmethod
    def from_bodies(cls, bodies: DataFrame) -> Delivery:
        """Load the CSV files from a DataFrame with one row per file: ``file_id``, ``file_name`` and ``body``."""
        return cls._from_whole_files(bodies.where(is_csv_name()))

    @classmethod
    def from_path(
        cls,
        spark: SparkSession,
        path: str,
        max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
        pattern: str = "*.csv",
    ) -> Delivery:
        """Recursively load matching files from ``path``, assigning one-based IDs in relative path order.

        Each small file is read as a single value. Large or compressed files are read line by line.
        """
        storage = Files(spark)
        if not storage.exists(path):
            raise MissingInputError(f"No CSV file found: {path} does not exist")
        if hidden_files := storage.matching(path, "{,[!_.]*/,[!_.]*/[!_.]*/}[_.]*.csv"):
            message = f"{len(hidden_files)} hidden file(s) not read, such as {hidden_files[0]}"
            warnings.warn(message, HiddenFileWarning, stacklevel=2)
        options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
        binary_df = spark.read.load(path, "binaryFile", **options)
        file_path = col("_metadata.file_path").alias("address")
        is_compressed = col("_metadata.file_name").rlike(_COMPRESSED)
        is_small = (col("_metadata.file_size") <= max_whole_file_bytes) & ~is_compressed
        n_files, n_small = binary_df.agg(count("*"), count_if(is_small)).first()
        if not n_files and not binary_df.inputFiles():
            raise MissingInputError(f"No CSV file found in {path}")

        rel_path = nullif(
            substr("path", lit(len(storage.qualified(path)) + 2)), lit("")
        )
        listing = binary_df.select(
            file_path,
            coalesce(rel_path, substring_index("path", "/", -1)).alias("file_name"),
        )
        file_lookup = broadcast_if_small(
            materialize(add_global_row_number(listing, ["file_name"], "file_id"))
        )
        body = col("content").cast("string")
        body = when(body.endswith("\n"), body).otherwise(concat(body, lit("\n")))
        bodies = binary_df.where(is_small).select(file_path, body.alias("body"))
        small = cls._from_whole_files(bodies.join(file_lookup, "address"))
        if n_small == n_files:
            return small
        sort_keys = "_metadata.file_block_start", monotonically_increasing_id().alias(
            "line"
        )
        lines = (
            spark.read.text(path, lineSep="\n", **options)
            .where(~is_small)
            .select(file_path, *sort_keys, "value")
        )
        large = cls._from_lines(lines.join(file_lookup, "address").drop("address"))
        return cls(
            small.files.unionByName(large.files), small.blocks.unionByName(large.blocks)
        )

    @classmethod
    def _from_whole_files(cls, bodies: DataFrame) -> Delivery:
        def is_too_long(record: Column) -> Column:
            line_breaks = regexp_count(record, lit("\n"))
            return (octet_length(record) > MAX_RECORD_LINES) & (
                line_breaks >= MAX_RECORD_LINES
            )

        split_df = bodies.select(
            "file_id",
            "file_name",
            _split_records(_strip_bom(col("body"))).alias("unchecked"),
        )
        validated = when(
            exists("unchecked", is_too_long), _raise_unclosed_quote()
        ).otherwise(col("unchecked"))
        split_df = split_df.withColumn("all_records", validated)
        block_indices = number_range(
            0, floor((size("all_records") - 2) / RECORDS_PER_BLOCK).cast("int")
        )
        block_records = transform(
            block_indices,
            lambda block: F.slice(
                "all_records", 2 + block * RECORDS_PER_BLOCK, RECORDS_PER_BLOCK
            ),
        )
        blocks = split_df.withColumn(
            "header", _parse_header(get("all_records", 0))
        ).select(
            "file_id", "header", posexplode(block_records).alias("block", "records")
        )
        files = with_header(bodies, col("body")).select(
            "file_id", "file_name", "header"
        )
        return cls(files, blocks.repartition("file_id", "block"))

    @classmethod
    def _from_lines(cls, lines: DataFrame) -> Delivery:
        """Group lines into blocks of complete records.

        Whether a line ends inside a quoted field can depend on whether it started in one. Each line preserves,
        toggles or resets the quote state, so the state is derived from the last reset and the toggles since.
        """
        line = col("value")
        opens_quote = line.contains('"') & line.rlike(_ENDS_IN_QUOTES)
        stays_open = ~line.contains('"') | concat(lit('"'), line).rlike(_ENDS_IN_QUOTES)
        flagged_df = lines.withColumns(
            {"opens": opens_quote.cast("int"), "stays_open": stays_open.cast("int")}
        )
        is_closed = (coalesce("settled", lit(0)) + col("flips")) % 2 == 0
        ends_record = (is_closed & ~line.isin("", "\r")).cast("int")
        numbered_df = (
            OrderedRows.of(
                materialize(flagged_df), ["file_id"], ["file_block_start", "line"]
            )
            .add(
                line_no=row_number(),
                flips=running_sum((col("opens") > col("stays_open")).cast("int")),
            )
            .add(
                settled=last_non_null(
                    when(col("opens") == col("stays_open"), col("opens") + col("flips"))
                )
            )
            .add(
                ended=running_sum(ends_record),
                last_closed=last_non_null(when(is_closed, col("line_no"))),
            )
            .rows()
        )
        is_too_long = (
            col("line_no") - coalesce("last_closed", lit(0)) >= MAX_RECORD_LINES
        )
        block = floor((col("ended") - ends_record - 1) / RECORDS_PER_BLOCK).cast("int")
        block = when(is_too_long, _raise_unclosed_quote()).otherwise(block)
        sorted_lines = sort_array(collect_list(struct("line_no", "value")))["value"]
        text = concat(array_join(sorted_lines, "\n"), lit("\n"))
        text_df = materialize(
            numbered_df.groupBy("file_id", "file_name", block.alias("block")).agg(
                text.alias("text")
            )
        )

        files = with_header(text_df.where(col("block") < 0), col("text")).select(
            "file_id", "file_name", "header"
        )
        files = materialize(files)
        blocks = join_lookup(
            text_df.where(col("block") >= 0),
            files.drop("file_name"),
            ["file_id"],
            ["block"],
        )
        return cls(
            files,
            blocks.select(
                "file_id",
                "header",
                "block",
                _split_records(col("text")).alias("records"),
            ),
        )

    def records(self, *block_columns: Column) -> DataFrame:
        """Return one row per data record: ``file_id``, one-based ``record_no``, ``record``, ``cells`` and ``surplus``.

        ``surplus`` is the record's field count minus the header's. ``block_columns`` are additional
        columns computed once per block from its header.
        """
        blocks = self.blocks.select(
            "file_id", "block", "records", size("header").alias("width"), *block_columns
        )
        return (
            blocks.select("*", posexplode("records").alias("index", "record"))
            .withColumn(
                "record_no",
                col("block").cast("bigint") * RECORDS_PER_BLOCK + col("index") + 1,
            )
            .withColumn("cells", split_fields(col("record")))
            .withColumn("surplus", size("cells") - col("width"))
            .drop("block", "records", "index", "width")
        )

    def bind(
        self,
        column_mapping: Mapping[str, str],
        reserved: Iterable[str] = (),
        keep_empty_text: bool = False,
    ) -> DataFrame:
        """Return one row per data record, with its string values mapped to column names in a ``fields`` struct.

        ``column_mapping`` maps headers to columns. Other common headers keep their names, prefixed with
        ``extra_`` if the name is in use or ``reserved``. Values of rare headers go into a single JSON object,
        ``other_fields``, so that unexpected headers cannot widen the schema for every record.

        Empty and missing fields are null, as is ``""`` unless ``keep_empty_text`` is set. A record with more
        fields than its header cannot be mapped safely; its raw text is returned in ``overlong_record``.
        """
        used_names = {
            "",
            *(name.lower() for name in (*column_mapping.values(), *reserved)),
        }

        def reserve_unique_name(name: str) -> str:
            while name.lower() in used_names:
                name = f"extra_{name}"
            used_names.add(name.lower())
            return name

        def get_header_index(header: Column) -> Column:
            return (array_position("header", header) - 1).cast("int")

        def get_field_value(index: Column) -> Column:
            cell = get("cells", index)
            return when(
                ~cell.isin([""] if keep_empty_text else ["", '""']), _unquote(cell)
            )

        common_headers, has_rare_headers = self._undeclared_headers(column_mapping)
        columns = {
            **column_mapping,
            **{header: reserve_unique_name(header) for header in common_headers},
        }
        mapped_headers = literal_array(list(columns), "string")
        rare_headers = array_except("header", mapped_headers)
        records = self.records(
            transform(mapped_headers, get_header_index).alias("places"),
            map_from_arrays(
                rare_headers, transform(rare_headers, get_header_index)
            ).alias("rare_places"),
        ).withColumn("values", transform("places", get_field_value))

        fields = [
            get("values", index).alias(name)
            for index, name in enumerate(columns.values())
        ]
        if has_rare_headers:
            other_fields = transform_values(
                "rare_places", lambda _, index: get_field_value(index)
            )
            other_fields = to_json(
                map_filter(other_fields, lambda _, value: value.isNotNull())
            )
            fields.append(
                nullif(other_fields, lit("{}")).alias(reserve_unique_name(OTHER_FIELDS))
            )
        overlong_record = when(col("surplus") > 0, col("record")).alias(
            "overlong_record"
        )
        return records.select(
            "file_id", "record_no", overlong_record, struct(*fields).alias("fields")
        )

    def records_before(self) -> DataFrame:
        """Return the offset of each ``file_id`` with records: ``before`` counts the records in preceding files."""
        counts = materialize(
            self.blocks.groupBy("file_id").agg(F.sum(size("records")).alias("records"))
        )
        running_totals = (
            OrderedRows.of(counts, [], ["file_id"])
            .add(through=running_sum("records"))
            .rows()
        )
        return materialize(
            running_totals.select(
                "file_id", (col("through") - col("records")).alias("before")
            )
        )

    def _undeclared_headers(
        self, declared_headers: Iterable[str]
    ) -> tuple[list[str], bool]:
        """Return the common undeclared headers, sorted by earliest position, and whether any rare ones exist.

        The number of common headers is at most :data:`RAREST_COLUMN` times the average column count per file.
        """
        files = materialize(
            self.files.select("file_id", "header").where(size("header") > 0)
        )
        headers = files.select(
            posexplode(array_distinct("header")).alias("place", "name")
        )
        is_common = count("*") * RAREST_COLUMN >= files.count()
        by_name = headers.where(~col("name").isin(list(declared_headers))).groupBy(
            "name"
        )
        header_stats = by_name.agg(
            F.min("place").alias("place"), is_common.alias("common")
        )
        common_headers = sort_array(
            collect_list(when(col("common"), struct("place", "name")))
        )["name"]
        return tuple(
            header_stats.agg(common_headers, count_if(~col("common")) > 0).first()
        )


def _raise_unclosed_quote() -> Column:
    message = lit(f"A quoted field is still open after {MAX_RECORD_LINES} lines in ")
    return raise_error(concat(message, "file_name"))


def _parse_header(record: Column) -> Column:
    names = transform(split_fields(record), lambda name: trim(_unquote(name)))
    return when(record != "", names).otherwise(array().cast("array<string>"))


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def _split_records(text: Column) -> Column:
    return regexp_extract_all(text, lit(_RECORD), 0)


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)

"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

A host's pages are concatenated into one token stream, whose suffix array identifies long substrings that
occur on several distinct pages. A block covered by such repeats is boilerplate if it appears on most pages,
or if its template slot contains mostly repeated text, as with rotating adverts. A sentence shared by a few
articles meets neither condition and is kept. Boilerplate that repetition cannot detect, such as reader
comments or the menu of a single-page host, is identified by its markup.

Large hosts are split into shards, each with its own suffix array. Per-substring page counts are summed
across shards, and the repeated substrings are joined back to the shards that contain them. Every rule
therefore uses exact host-level counts, regardless of host size or sharding.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from clinicmart.llm import arrays
from clinicmart.llm.host_stream import HostStream, count_distinct_pages
from clinicmart.llm.html_blocks import Zone, split_blocks
from clinicmart.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_chunks,
    map_groups,
    map_partitions,
    store,
)
from clinicmart.llm.texts import Texts, Words
from clinicmart.operators import joins
from clinicmart.operators.joins import join_lookup
from clinicmart.session import session_settings

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_FINGERPRINT_COUNTS_SCHEMA = "host bigint, shard bigint, part bigint, counts binary"
_SUBSTRING_COUNTS_SCHEMA = (
    "host bigint, shard bigint, most bigint, substring bigint, pages bigint"
)
# Fingerprint bits within a partition. Each host has as many fingerprint partitions as shards.
_PART_BITS = 28
_SLOT_TOTAL_COLUMNS = (
    "pages",
    "tokens",
    "repeated",
    "article_tokens",
    "article_repeated",
)
# Keep row groups small: each shard is one large row, and Spark reads a whole row group into memory.
_SMALL_ROW_GROUP_CONF = {
    "parquet.block.size": str(BATCH_BYTES),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for boilerplate detection.

    A repeat is a substring of ``repeat_tokens`` tokens, or a whole block, found on at least ``repeat_pages``
    distinct pages of a host. Repeats must cover ``block_share`` of a block, and either occur on ``host_share``
    of the pages or cover that fraction of the block's slot. A slot is only evaluated if it appears on at least
    ``min_pages`` pages, or ``min_article_pages`` inside article markup. ``shard_bytes`` limits the HTML
    processed per task and does not affect the result.
    """

    repeat_tokens: int = 8
    repeat_pages: int = 2
    block_share: float = 0.6
    host_share: float = 0.8
    min_pages: int = 3
    min_article_pages: int = 8
    shard_bytes: int = 4 * 2**20
    use_markup: bool = True

    def __post_init__(self) -> None:
        if self.repeat_pages < 2 or not self.host_share > 0:
            raise ValueError("repeat_pages must be at least 2, and host_share above 0")


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` (one line per block) and ``n_repeated_blocks``.

    Null or empty HTML yields empty text, and pages without a URL are grouped as one host. Every row is returned
    regardless of its id; duplicate pages are counted once and get the same text. Other columns are
    ignored, and empty input yields an empty result.
    """
    pages = pages.select(
        pages[id_column],
        pages[url_column].cast("string"),
        pages[html_column].cast("string"),
    )
    id_type = pages.schema[0].dataType.simpleString()
    shards = _ShardTable(
        _build_shards(pages.toDF("page_id", "url", "text"), id_type, rules), rules
    )
    representatives = _select_representative_pages(shards)
    repeats = _find_repeats(shards, representatives)
    shard_metadata = store(
        repeats.drop("witnesses").join(
            _classify_slots(shards, repeats), "shard", "left"
        )
    )
    return shards.map(
        shard_metadata,
        _extract_shard_text,
        f"page_id {id_type}, url string, text string, n_repeated_blocks bigint",
    )


@dataclass(frozen=True)
class _Shard:
    """One row of the shard table, joined with metadata computed for its host."""

    row: pa.RecordBatch
    rules: BoilerplateRules

    def __getitem__(self, name: str) -> np.ndarray:
        return pc.list_flatten(self.row[name]).to_numpy()

    def value(self, name: str) -> int | bytes:
        return self.row[name][0].as_py()

    def repeat(self, column_names: list[str], num_rows: int) -> Columns:
        return [np.full(num_rows, self.value(name)) for name in column_names]

    @cached_property
    def lines(self) -> list[bytes]:
        return zstandard.decompress(self.value("lines")).splitlines()

    @cached_property
    def stream(self) -> HostStream:
        words = Words.of(Texts.of(pa.array(self.lines, pa.binary())))
        return HostStream.of(words, self["slots"], self.rules.repeat_tokens)

    def fingerprints(self, substrings: np.ndarray) -> np.ndarray:
        """Truncate substring hashes to fingerprints that are consistent across the host's shards."""
        return substrings % (self.value("host_shards") << _PART_BITS)

    @cached_property
    def witness_of_block(self) -> np.ndarray:
        """The page index of each block, or -1 if its page is a duplicate represented by another copy."""
        versions, first_indices = np.unique(self["versions"], return_index=True)
        representatives = first_indices[np.isin(versions, self["witnesses"])]
        page_indices = np.full(len(self["versions"]), -1)
        page_indices[representatives] = representatives
        return np.repeat(page_indices, self["n_blocks"])


@dataclass(frozen=True)
class _ShardTable:
    """Parsed pages, materialized once with one row per shard."""

    table: DataFrame
    rules: BoilerplateRules

    def map(
        self, shard_metadata: DataFrame, func: Callable[[_Shard], Columns], schema: str
    ) -> DataFrame:
        """Join each shard to its row of ``shard_metadata`` and apply ``func``."""
        rules = self.rules

        def process_batches(batches: Batches) -> Iterator[Columns]:
            return (
                func(_Shard(batch.slice(row_index, 1), rules))
                for batch in batches
                for row_index in range(len(batch))
            )

        # Estimate the in-memory size: a host's shards have overlapping arrays, which can be far smaller on disk.
        array_sizes = [
            coalesce(array_size(name), lit(0))
            for name, dtype in shard_metadata.dtypes
            if dtype.startswith("array")
        ]
        num_values = (
            shard_metadata.agg(
                F.sum(sum(array_sizes) + len(shard_metadata.columns))
            ).first()[0]
            or 0
        )
        join_strategy = (
            "broadcast" if 8 * num_values <= joins.MAX_BROADCAST_BYTES else "merge"
        )
        return map_partitions(
            self.table.join(shard_metadata.drop("host").hint(join_strategy), "shard"),
            process_batches,
            schema,
        )


def _build_shards(pages: DataFrame, id_type: str, rules: BoilerplateRules) -> DataFrame:
    pages = pages.withColumn(
        "host",
        xxhash64(regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1)),
    )
    # Add a fixed overhead per page, since even an empty page uses task memory.
    estimated_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + 256)
    large_hosts = (
        pages.groupBy("host")
        .agg(ceil(estimated_bytes / rules.shard_bytes).alias("shards"))
        .where("shards > 1")
    )
    shard_index = pmod(xxhash64("page_id", "url", "text"), coalesce("shards", lit(1)))
    sharded = join_lookup(pages, store(large_hosts), ["host"], ["page_id", "url"])
    sharded = sharded.select(
        "host", xxhash64("host", shard_index).alias("shard"), "page_id", "url", "text"
    )

    key_schema = "host bigint, shard bigint"
    block_schema = "lines binary, slots array<bigint>, zones array<int>"
    page_fields = {
        "page_ids": id_type,
        "urls": "string",
        "contents": "bigint",
        "versions": "bigint",
        "n_blocks": "int",
    }
    page_schema = ", ".join(f"{name} {dtype}" for name, dtype in page_fields.items())
    page_array_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in page_fields.items()
    )
    parsed = map_chunks(
        sharded,
        lambda chunk: _parse_pages(chunk, rules.use_markup),
        f"{key_schema}, {page_schema}, {block_schema}",
    )
    with session_settings(pages.sparkSession, _SMALL_ROW_GROUP_CONF):
        return store(
            map_groups(
                parsed,
                ["shard"],
                _concatenate_pages,
                f"{key_schema}, {page_array_schema}, {block_schema}",
            )
        )


def _select_representative_pages(shards: _ShardTable) -> DataFrame:
    """Return each shard's representative pages after deduplication, and its host's page-count threshold ``most``."""
    pages = shards.table.select(
        "host", "shard", inline(arrays_zip("contents", "versions"))
    )
    representatives = (
        pages.groupBy("host", "contents")
        .agg(F.min(struct("versions", "shard")).alias("page"))
        .select("page.*")
    )
    representatives_by_shard = representatives.groupBy("shard").agg(
        collect_list("versions").alias("witnesses")
    )
    common_threshold = greatest(
        ceil(shards.rules.host_share * count_distinct("contents") - 1e-9), lit(2)
    )
    host_stats = pages.groupBy("host").agg(
        common_threshold.alias("most"), count_distinct("shard").alias("host_shards")
    )
    shards_with_stats = join_lookup(
        shards.table.select("host", "shard"), store(host_stats), ["host"], ["shard"]
    )
    return store(shards_with_stats.join(representatives_by_shard, "shard", "left"))


def _find_repeats(shards: _ShardTable, representatives: DataFrame) -> DataFrame:
    """Add each shard's repeated substrings as ``repeats``, and those on most of the host's pages as ``common``.

    Most substrings occur on only one page, so the first pass sums page counts by fingerprint, which needs far
    less data. Fingerprint collisions can only increase a sum, so there are no false negatives. The second
    pass recounts the candidates that reach the threshold by their full hash.
    """
    min_pages = shards.rules.repeat_pages
    substring = col("substring")
    page_count = col("pages")

    def join_shard_aggregates(df: DataFrame, **aggregations: Column) -> DataFrame:
        shard_aggregates = df.groupBy("shard").agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        return store(representatives.join(shard_aggregates, "shard", "left"))

    fingerprint_counts = shards.map(
        representatives, _count_fingerprints, _FINGERPRINT_COUNTS_SCHEMA
    )
    candidates = map_groups(
        fingerprint_counts,
        ["host", "part"],
        lambda partition: _find_candidate_fingerprints(partition, min_pages),
        "shard bigint, own array<bigint>",
    )
    shard_candidates = join_shard_aggregates(
        candidates, nominees=flatten(collect_list("own"))
    )

    counts = store(
        shards.map(
            shard_candidates, _count_candidate_substrings, _SUBSTRING_COUNTS_SCHEMA
        )
    )
    totals = (
        counts.groupBy("host", "most", "substring")
        .agg(F.sum("pages").alias("pages"))
        .where(page_count >= min_pages)
    )
    repeats = totals.select(
        "host", "substring", (page_count >= col("most")).alias("is_common")
    )
    shard_repeats = join_lookup(
        counts.select("host", "shard", "substring"),
        repeats,
        ["host", "substring"],
        ["shard"],
        "inner",
    )
    common = collect_list(when(col("is_common"), substring))
    return join_shard_aggregates(
        shard_repeats, repeats=collect_list(substring), common=common
    )


def _classify_slots(shards: _ShardTable, repeats: DataFrame) -> DataFrame:
    """Return each shard's slots that contain mostly repeated text, and those on enough pages to be evaluated."""
    rules = shards.rules
    column_names = ("host", "shard", "slot", *_SLOT_TOTAL_COLUMNS)
    shard_totals = store(
        shards.map(
            repeats,
            _compute_slot_totals,
            ", ".join(f"{name} bigint" for name in column_names),
        )
    )
    slot_stats = shard_totals.groupBy("host", "slot").agg(
        F.sum("pages").alias("pages"),
        (F.sum("repeated") >= rules.host_share * F.sum("tokens")).alias("stale"),
    )
    # If most article text repeats, the pages are versions of one article rather than a template.
    has_distinct_articles = F.sum("article_repeated") < rules.block_share * F.sum(
        "article_tokens"
    )
    shard_slots = join_lookup(
        shard_totals.select("host", "shard", "slot"),
        slot_stats,
        ["host", "slot"],
        ["shard"],
    )
    shard_slots = join_lookup(
        shard_slots,
        shard_totals.groupBy("host").agg(has_distinct_articles.alias("varied")),
        ["host"],
        ["shard", "slot"],
    )
    conditions = {
        "stale_slots": col("stale"),
        "judged_slots": col("pages") >= rules.min_pages,
        "judged_article_slots": (col("pages") >= rules.min_article_pages)
        & col("varied"),
    }
    aggregations = (
        collect_list(when(condition, col("slot"))).alias(name)
        for name, condition in conditions.items()
    )
    return shard_slots.groupBy("shard").agg(*aggregations)


def _parse_pages(chunk: pa.RecordBatch, use_markup: bool) -> Columns:
    """Parse pages into blocks and hash them.

    ``contents`` is the deduplication key and ignores ``Zone.FURNITURE`` blocks; ``versions`` includes them.
    """
    pages = [
        split_blocks(html.decode(errors="replace"))
        for html in Texts.of(chunk["text"]).to_binary().to_pylist()
    ]
    if not use_markup:
        pages = [
            [block._replace(zone=Zone.UNMARKED) for block in page] for page in pages
        ]
    page_texts = ["".join(f"{block.text}\n" for block in page) for page in pages]
    slots = [[block.slot for block in page] for page in pages]
    zones = [[block.zone for block in page] for page in pages]
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        *chunk.select(["host", "shard", "page_id", "url"]).columns,
        [
            _hash_text(
                "\n".join(block.text for block in page if block.zone != Zone.FURNITURE)
            )
            for page in pages
        ],
        [
            _hash_text(f"{text}{page_slots}{bytes(page_zones)}")
            for text, page_slots, page_zones in zip(page_texts, slots, zones)
        ],
        [len(page) for page in pages],
        [compressor.compress(text.encode()) for text in page_texts],
        slots,
        zones,
    ]


def _hash_text(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _concatenate_pages(pages: pa.Table) -> Columns:
    host, shard, *page_columns, lines, slots, zones = (
        column.combine_chunks() for column in pages.columns
    )
    text = b"".join(map(zstandard.ZstdDecompressor().decompress, lines.to_pylist()))

    def as_list(values: pa.Array) -> pa.Array:
        return arrays.to_list_array(values, np.array([0, len(values)]))

    block_columns = (
        [zstandard.compress(text)],
        as_list(slots.flatten()),
        as_list(zones.flatten()),
    )
    return [host[:1], shard[:1], *map(as_list, page_columns), *block_columns]


def _count_fingerprints(shard: _Shard) -> Columns:
    """Return the shard's fingerprints and page counts, packed by partition.

    Substrings found only in duplicate pages get a count of 0, so their results still join back to this shard.
    """
    min_pages = shard.rules.repeat_pages if shard.value("host_shards") == 1 else 0
    substrings, page_counts = shard.stream.frequent(
        shard.witness_of_block, min_pages - 1
    )
    fingerprints = shard.fingerprints(substrings)
    order = np.argsort(fingerprints)
    (partition_ids, low_bits), page_counts = (
        np.divmod(fingerprints[order], 1 << _PART_BITS),
        page_counts[order],
    )
    offsets = arrays.run_offsets(partition_ids)
    packed_counts = [
        _pack_counts(low_bits[start:end], page_counts[start:end])
        for start, end in pairwise(offsets)
    ]
    return [
        *shard.repeat(["host", "shard"], len(packed_counts)),
        partition_ids[offsets[:-1]],
        packed_counts,
    ]


def _pack_counts(sorted_fingerprints: np.ndarray, pages: np.ndarray) -> bytes:
    """Pack delta-encoded fingerprints and page counts. Both are small, so they compress well after byte shuffling."""
    values = np.column_stack([np.diff(sorted_fingerprints, prepend=0), pages]).astype(
        "<u4"
    )
    return zstandard.compress(values.view(np.uint8).T.tobytes(), 1)


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, page_counts = (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u4")
        .T
    )
    return np.cumsum(deltas, dtype=np.int64), page_counts


def _find_candidate_fingerprints(partition: pa.Table, min_pages: int) -> Columns:
    """Return each shard's fingerprints in this partition whose host-level page count is at least ``min_pages``."""
    low_bits, page_counts = zip(*map(_unpack_counts, partition["counts"].to_pylist()))
    fingerprints = partition["part"][0].as_py() << _PART_BITS | np.concatenate(low_bits)
    group_ids = np.unique(fingerprints, return_inverse=True)[1]
    is_candidate = (np.bincount(group_ids, np.concatenate(page_counts)) >= min_pages)[
        group_ids
    ]
    offsets = arrays.lengths_to_offsets(is_candidate)[
        arrays.lengths_to_offsets(
            np.array([len(shard_bits) for shard_bits in low_bits])
        )
    ]
    return [
        partition["shard"].combine_chunks(),
        arrays.to_list_array(fingerprints[is_candidate], offsets),
    ]


def _count_candidate_substrings(shard: _Shard) -> Columns:
    substrings = shard.stream.substrings
    is_candidate = pc.is_in(
        shard.fingerprints(substrings), pa.array(shard["nominees"], pa.int64())
    )
    candidates = pc.unique(pc.filter(substrings, is_candidate)).to_numpy()
    page_counts = shard.stream.count(candidates, shard.witness_of_block)
    return [
        *shard.repeat(["host", "shard", "most"], len(page_counts)),
        candidates,
        page_counts,
    ]


def _compute_slot_totals(shard: _Shard) -> Columns:
    slots, slot_indices = np.unique(shard["slots"], return_inverse=True)
    is_representative = shard.witness_of_block >= 0
    token_counts = (shard.stream.sizes, shard.stream.covered(shard["repeats"]))
    totals = [
        np.bincount(slot_indices, counts * block_mask).astype(np.int64)
        for block_mask in (
            is_representative,
            is_representative & (shard["zones"] == Zone.ARTICLE),
        )
        for counts in token_counts
    ]
    page_counts = count_distinct_pages(slot_indices, shard.witness_of_block, len(slots))
    return [*shard.repeat(["host", "shard"], len(slots)), slots, page_counts, *totals]


def _extract_shard_text(shard: _Shard) -> Columns:
    stream = shard.stream
    zones = shard["zones"]
    offsets = arrays.lengths_to_offsets(shard["n_blocks"])

    def is_slot_in(column_name: str) -> np.ndarray:
        return np.isin(shard["slots"], shard[column_name])

    covered_tokens = np.where(
        is_slot_in("stale_slots"),
        stream.covered(shard["repeats"]),
        stream.covered(shard["common"]),
    )
    is_eligible = np.where(
        zones == Zone.ARTICLE,
        is_slot_in("judged_article_slots"),
        is_slot_in("judged_slots"),
    )
    is_repeated = is_eligible & (
        covered_tokens >= shard.rules.block_share * stream.sizes
    )
    is_main_text = ~is_repeated & (zones != Zone.FURNITURE)
    texts = [
        b"\n".join(compress(shard.lines[start:end], is_main_text[start:end]))
        for start, end in pairwise(offsets)
    ]
    id_columns = (pc.list_flatten(shard.row[name]) for name in ("page_ids", "urls"))
    return [
        *id_columns,
        pa.array(texts).cast(pa.string()),
        arrays.reduce_segments(np.add, is_repeated, offsets),
    ]

"""Deduplicate the visit stream."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clinicmart.operators.columns import replace_nans_with_nulls
from clinicmart.streaming.sinks import start_appending


def deduplicate_visit_stream(visits: DataFrame) -> DataFrame:
    """Keep the first occurrence of each ``visit_id``. The state holds all ids seen so far.

    Streaming deduplication has no map-side step, so a heavily duplicated id would overload one task.
    Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["visit_id"]
            yield batch.take(pc.index_in(pc.unique(ids), value_set=ids))

    return visits.mapInArrow(deduplicate_batches, visits.schema).dropDuplicates(
        ["visit_id"]
    )


def start_unique_visits(
    visits: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated visits to a stored table to prevent double billing."""
    return start_appending(
        deduplicate_visit_stream(replace_nans_with_nulls(visits)),
        folder,
        interval=interval,
    )

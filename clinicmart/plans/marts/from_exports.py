"""Build the reporting tables directly from CSV exports, supporting any patient ID format."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clinicmart.functions.draws import DEFAULT_SEED
from clinicmart.plans.enrichment.catalogs import Catalogs, build_preset_catalogs
from clinicmart.plans.enrichment.enrich import enrich_log, write_enriched
from clinicmart.plans.ingestion.raw_exports import RAW_HEADERS, RAW_TYPES
from clinicmart.plans.ingestion.records import RECORD_KEY, parse_exports
from clinicmart.plans.marts.star_schema import (
    build_mart_reports,
    materialize_cell_totals,
    write_marts,
)
from clinicmart.runtime.scratch import materialize
from clinicmart.schemas import ENRICHED_COLUMNS, EXPORT_HEADERS
from clinicmart.sources.csv_format import ANY_ID
from clinicmart.sources.landing import Delivery
from clinicmart.sources.outputs import JobResult, write_reports, write_table


def run_exports_to_marts(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    seed: int = DEFAULT_SEED,
    catalogs: Catalogs | None = None,
    as_of: date | None = None,
) -> JobResult:
    """Build an enriched log and the six reporting tables from all ``*.csv`` files in a landing folder."""
    delivery = Delivery.from_path(spark, landing_folder)
    return build_from_exports(
        delivery, catalogs or build_preset_catalogs(spark), output_folder, seed, as_of
    )


def build_from_exports(
    delivery: Delivery,
    catalogs: Catalogs,
    output_folder: str,
    seed: int = DEFAULT_SEED,
    as_of: date | None = None,
) -> JobResult:
    """Write the enriched log with the original export headers, then build the marts from the written log.

    Patient IDs are kept as strings to avoid losing any in a cast. Values in undeclared columns are kept,
    records with too many fields are quarantined, and a rerun overwrites all outputs.
    """
    column_types = RAW_TYPES | {"patient_id": ANY_ID}
    exports = parse_exports(
        delivery,
        RAW_HEADERS,
        column_types,
        reserved=(*EXPORT_HEADERS, *ENRICHED_COLUMNS),
    )
    overlong_records = write_table(
        exports.overlong_records(), output_folder, "overlong_records"
    )
    enriched_tables = write_enriched(
        enrich_log(exports.log(), catalogs, seed),
        catalogs,
        output_folder,
        export_headers=True,
    )

    enriched = materialize(enriched_tables["appointments_enriched"])
    cell_totals = materialize_cell_totals(enriched)
    marts = write_marts(
        enriched,
        catalogs.clinics,
        catalogs.treatments,
        output_folder,
        as_of,
        cells=cell_totals,
    )
    reports = write_reports(build_mart_reports(marts, cell_totals), output_folder)
    return JobResult(
        {
            "appointments_enriched": enriched,
            "overlong_records": overlong_records,
            **marts,
        },
        reports,
    )


def with_first_record(patients: DataFrame, enriched: DataFrame) -> DataFrame:
    """Add the lineage columns ``first_file_id`` and ``first_record_no``, linking each patient to a source record."""
    lineage_columns = (col(name).alias(f"first_{name}") for name in RECORD_KEY)
    return (
        enriched.where("is_first_visit")
        .select("patient_id", *lineage_columns)
        .join(patients, "patient_id")
    )

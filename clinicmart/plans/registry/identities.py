"""Entity resolution for duplicate patient registrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from clinicmart.functions.base import all_not_null
from clinicmart.functions.text import normalize
from clinicmart.operators.components import connected_components, build_edges_by_key
from clinicmart.operators.joins import join_lookup, spread
from clinicmart.operators.similarity import find_one_edit_pairs
from clinicmart.runtime.scratch import materialize

_BLOCKING_KEYS = ["clinic_id", "age"]


def resolve_persons(patients: DataFrame) -> DataFrame:
    """Resolve each registration to a person, with that person's registration count and first visit date.

    Registrations match if they share an email address, or first name, last name, age and clinic.
    Matching is transitive, and ``person_id`` is the smallest patient id in the connected component.
    """
    normalized = patients.withColumns(
        {name: normalize(name) for name in ("email", "first_name", "last_name")}
    )
    identity_columns = ("first_name", "last_name", *_BLOCKING_KEYS)
    match_keys = array(
        when(col("email").contains("@"), array("email")),
        when(
            all_not_null(*identity_columns),
            array(*(col(name).cast("string") for name in identity_columns)),
        ),
    )
    node_keys = normalized.select(
        col("patient_id").alias("node"), explode(match_keys).alias("key")
    )
    components = connected_components(build_edges_by_key(node_keys))

    registrations = materialize(
        patients.join(components, col("patient_id") == col("node"), "left").select(
            "patient_id",
            coalesce("root", "patient_id").alias("person_id"),
            "first_visit_date",
        )
    )
    persons = registrations.groupBy("person_id").agg(
        count("*").alias("registrations"),
        F.min("first_visit_date").alias("person_first_visit"),
    )
    return join_lookup(
        registrations.drop("first_visit_date"), persons, ["person_id"], ["patient_id"]
    )


def find_likely_duplicates(patients: DataFrame) -> DataFrame:
    """Find pairs of registrations with the same clinic and age whose full names are within edit distance 1.

    Matching runs on distinct spellings, and only the matches are joined back to their registrations.
    This avoids generating pairs of registrations that do not match.
    """
    full_name = concat(normalize("first_name"), lit(" "), normalize("last_name"))
    keys = [*_BLOCKING_KEYS, "name"]
    names = materialize(
        patients.select("patient_id", *_BLOCKING_KEYS, full_name.alias("name")).where(
            all_not_null(*keys)
        )
    )
    name_counts = names.groupBy(*keys).agg(count("*").alias("registrations"))

    fuzzy_matches = find_one_edit_pairs(
        name_counts, _BLOCKING_KEYS, "name", "other_name"
    )
    exact_matches = name_counts.where(col("registrations") > 1).select(
        *keys, col("name").alias("other_name")
    )
    matches = materialize(fuzzy_matches.unionByName(exact_matches))

    left = join_lookup(names, matches, keys, ["patient_id"], "inner")
    right = names.withColumnsRenamed({"patient_id": "other_id", "name": "other_name"})
    pairs = join_lookup(
        materialize(spread(left, "patient_id")),
        right,
        [*_BLOCKING_KEYS, "other_name"],
        ["patient_id"],
        "inner",
    )
    is_fuzzy_match = col("name") != col("other_name")
    return pairs.where(is_fuzzy_match | (col("patient_id") < col("other_id"))).select(
        least("patient_id", "other_id").alias("patient_a"),
        greatest("patient_id", "other_id").alias("patient_b"),
        is_fuzzy_match.cast("int").alias("edits"),
    )

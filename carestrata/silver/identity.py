"""Patient identity resolution using shared identifiers and recorded merges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    size,
    when,
)

from carestrata.functions.references import extract_reference_id
from carestrata.functions.text import present
from carestrata.operators.graphs import connected_components, resolve_terminal_nodes
from carestrata.operators.joins import join_skewed
from carestrata.operators.versions import get_top_versions
from carestrata.silver.flatten import select_current_fields
from carestrata.sources.schemas import PATIENT
from carestrata.sources.workspace import materialise

# Identifiers shared by more patients than this are treated as placeholders (e.g. all zeros) and ignored.
MAX_PATIENTS_PER_IDENTIFIER = 10


def build_shared_identifier_edges(
    patients: DataFrame, max_patients: int = MAX_PATIENTS_PER_IDENTIFIER
) -> DataFrame:
    """Build edges linking bronze patients that share an identifier to the lowest patient ID among them."""
    current_patients = select_current_fields(
        patients, PATIENT, identifier=col("identifier")
    )
    identifier_key = ["system", "value"]
    identifiers = current_patients.select(
        "patient_id", inline(array_distinct("identifier"))
    )
    identifiers = identifiers.where(
        present("system").isNotNull() & present("value").isNotNull()
    )
    # One patient over the limit is enough to detect a placeholder, so avoid shuffling the rest.
    capped = get_top_versions(
        identifiers, identifier_key, ["patient_id"], max_patients + 1, "holder_no"
    )
    patients_by_identifier = capped.groupBy(*identifier_key).agg(
        collect_list("patient_id").alias("holders")
    )
    shared_identifiers = patients_by_identifier.where(
        size("holders").between(2, max_patients)
    )
    return shared_identifiers.select(
        array_min("holders").alias("a"), explode("holders").alias("b")
    )


def persons(
    patients: DataFrame, max_patients: int = MAX_PATIENTS_PER_IDENTIFIER
) -> DataFrame:
    """Cluster bronze patients that share identifiers, directly or transitively.

    ``person_id`` is the lowest patient ID in the cluster and ``record_count`` is the cluster size.
    """
    current_patients = select_current_fields(patients, PATIENT)
    edges = build_shared_identifier_edges(patients, max_patients)
    members = connected_components(edges).toDF("patient_id", "person_id")
    cluster_sizes = members.groupBy("person_id").agg(
        (count("*") + 1).alias("record_count")
    )
    roots = cluster_sizes.withColumn("patient_id", col("person_id"))
    linked_patients = join_skewed(
        members, cluster_sizes, ["person_id"], "inner"
    ).unionByName(roots)
    return current_patients.join(linked_patients, "patient_id", "left").select(
        "patient_id",
        coalesce("person_id", "patient_id").alias("person_id"),
        coalesce("record_count", lit(1)).alias("record_count"),
    )


def _successor() -> Column:
    replacements = F.filter("link", lambda link: link["type"] == "replaced-by")
    return extract_reference_id(get(replacements, 0)["other"]["reference"], "Patient")


def resolve_merge_survivors(patients: DataFrame) -> DataFrame:
    """Follow each bronze patient's ``replaced-by`` links to the surviving record.

    ``outcome`` is active, merged, dangling (the links lead to an unknown ID) or loop. Only active
    and merged records have a ``survivor_id``, with ``hops`` counting the links followed.
    """
    current_patients = materialise(
        select_current_fields(patients, PATIENT, successor=_successor()), "successors"
    )
    links = current_patients.where(col("successor").isNotNull()).toDF("node", "target")
    known_ids = current_patients.select(
        col("patient_id").alias("end"), col("patient_id").alias("survivor")
    )
    terminal_nodes = (
        resolve_terminal_nodes(links)
        .join(known_ids, "end", "left")
        .withColumnRenamed("node", "patient_id")
    )
    is_active = col("successor").isNull()
    is_merged = col("survivor").isNotNull()
    outcome = (
        when(is_active, "active")
        .when(is_merged, "merged")
        .when(col("end").isNotNull(), "dangling")
        .otherwise("loop")
    )
    return current_patients.join(terminal_nodes, "patient_id", "left").select(
        "patient_id",
        outcome.alias("outcome"),
        when(is_active, col("patient_id"))
        .otherwise(col("survivor"))
        .alias("survivor_id"),
        when(is_active, 0).when(is_merged, col("hops")).cast("int").alias("hops"),
    )

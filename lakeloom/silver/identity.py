"""Identity resolution for passengers with malformed, missing or multiple ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null, union_all
from lakeloom.functions.text import name_without_order, repaired_id
from lakeloom.operators.graphs import connected_components
from lakeloom.operators.joins import lookup, skew_join
from lakeloom.operators.key_filter import KeyFilter
from lakeloom.operators.similarity import similar_text_join
from lakeloom.storage.scratch import materialize, materialize_with_metrics

# Ids shared by many unrelated people: one for unknown passengers and one for all walk-up passengers.
PLACEHOLDER_IDS = ("N/A", "9999999999")

_VALID_ID_PATTERN = r"\A(?:0|[1-9][0-9]*+)\z"

# The key for fuzzy matching against tickets: a flight id and a normalised name.
_SEARCH_KEYS = ("flight_id", "sought")


def id_repairs(checkins: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return each malformed check-in passenger id, its repaired value and the count of ticket rows that would match."""
    malformed_ids = (
        checkins.where(~F.col("passenger_id").rlike(_VALID_ID_PATTERN))
        .groupBy("passenger_id")
        .agg(F.count("*").alias("checkin_rows"))
        .withColumn("repaired_id", repaired_id(F.col("passenger_id")))
    )
    ticket_counts = tickets.groupBy(
        F.col("passenger_id").cast("string").alias("repaired_id")
    ).count()
    return lookup(
        materialize(malformed_ids, "damaged"), ticket_counts, ["repaired_id"]
    ).select(
        "passenger_id",
        "repaired_id",
        "checkin_rows",
        F.zeroifnull("count").alias("ticket_rows"),
    )


def _find_closest_name_matches(
    search_names: DataFrame, ticket_holders: DataFrame, max_edits: int
) -> DataFrame:
    """Return the minimum ``distance``, its ``candidates`` count and one candidate id per ``_SEARCH_KEYS`` value.

    Keys with no match within ``max_edits`` are omitted. Names are deduplicated first, so a common name is
    compared only once. Passenger rows are joined back only for ties, as one passenger may have several tied names.
    """
    candidate_aggs = F.count_distinct("passenger_id").alias("candidates"), F.min(
        "passenger_id"
    ).alias("passenger_id")
    candidate_names = materialize(
        ticket_holders.groupBy("flight_id", "name").agg(*candidate_aggs), "names"
    )
    search_window = Window.partitionBy(*_SEARCH_KEYS)
    closest_matches, tie_count = materialize_with_metrics(
        similar_text_join(
            search_names, candidate_names, ["flight_id"], "sought", "name", max_edits
        )
        .withColumn("least", F.min("distance").over(search_window))
        .where("distance = least")
        .withColumn("is_tied", F.count("*").over(search_window) > 1),
        "closest",
        F.count_if("is_tied"),
    )
    match_dfs = [closest_matches.where(~F.col("is_tied"))]
    if tie_count:
        tied_matches = closest_matches.where("is_tied").select(
            *_SEARCH_KEYS, "distance", "name"
        )
        match_dfs.append(
            skew_join(ticket_holders, tied_matches, ["flight_id", "name"])
            .groupBy(*_SEARCH_KEYS, "distance")
            .agg(*candidate_aggs)
        )
    return union_all(match_dfs).select(
        *_SEARCH_KEYS, "distance", "candidates", "passenger_id"
    )


def match_by_name(
    checkins: DataFrame, tickets: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy match each check-in name without a passenger id to the closest ticket holder name on its flight.

    Case and word order are ignored. ``candidates`` counts the passengers at the minimum edit distance.
    The id is returned only for a unique match, because a wrong id is worse than a missing one.
    """
    has_flight_and_name = all_not_null(["flight_id", "name"])
    normalised_name = name_without_order(F.col("name"))
    unidentified = (
        checkins.where(has_flight_and_name & F.col("passenger_id").isNull())
        .select("flight_id", "name")
        .distinct()
    )
    unidentified = materialize(
        unidentified.withColumn("sought", normalised_name), "unknown"
    )

    ticket_holders = tickets.where(
        has_flight_and_name & F.col("passenger_id").isNotNull()
    ).select("flight_id", "passenger_id", "name")
    ticket_holders = (
        KeyFilter.of(unidentified, ["flight_id"])
        .inside(ticket_holders)
        .withColumn("name", normalised_name)
    )

    closest_matches = _find_closest_name_matches(
        unidentified.select(*_SEARCH_KEYS).distinct(), ticket_holders, max_edits
    )
    return lookup(unidentified, closest_matches, _SEARCH_KEYS).select(
        "flight_id",
        "name",
        F.when(F.col("candidates") == 1, F.col("passenger_id")).alias(
            "matched_passenger_id"
        ),
        "distance",
        F.zeroifnull("candidates").alias("candidates"),
    )


def identity_clusters(checkins: DataFrame) -> DataFrame:
    """Cluster passenger ids that are transitively connected by shared travel documents.

    Each holder of a document is linked only to its first holder (the minimum id), so n holders produce
    O(n) edges rather than O(n^2). Most ids share no document and never enter the graph.
    """
    passenger_id = F.col("passenger_id")
    document_no = F.col("document_no")
    identified_checkins = checkins.where(~passenger_id.isin(*PLACEHOLDER_IDS))
    id_document_pairs = materialize(
        identified_checkins.select(passenger_id, document_no).distinct(), "ids"
    )
    non_null_pairs = id_document_pairs.where(document_no.isNotNull())
    holder_stats = non_null_pairs.groupBy(document_no).agg(
        F.min(passenger_id).alias("first_holder"), F.count("*").alias("holders")
    )
    documents = materialize(holder_stats, "documents")
    shared_documents = lookup(
        non_null_pairs, documents.where(F.col("holders") > 1), ["document_no"], "inner"
    )
    edges = shared_documents.select(
        passenger_id.alias("src"), F.col("first_holder").alias("dst")
    ).where("src != dst")
    components = connected_components(edges).withColumnRenamed("node", "passenger_id")

    # Attribute each document to its first holder so that it is counted only once in its cluster.
    partial_counts = union_all(
        [
            id_document_pairs.select(passenger_id, F.lit(0).alias("documents")),
            documents.select(
                F.col("first_holder").alias("passenger_id"), F.lit(1).alias("documents")
            ),
        ]
    )
    document_counts = partial_counts.groupBy(passenger_id).agg(
        F.sum("documents").alias("documents")
    )
    members = materialize(
        document_counts.join(components, "passenger_id", "left"), "members"
    )

    linked_members = members.where(F.col("component").isNotNull())
    clusters = linked_members.groupBy("component").agg(
        F.min(passenger_id).alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.sum("documents").alias("documents"),
    )
    singletons = members.where(F.col("component").isNull()).select(
        passenger_id,
        passenger_id.alias("cluster_id"),
        F.lit(1).cast("long").alias("cluster_size"),
        "documents",
    )
    return singletons.unionByName(
        lookup(linked_members.drop("documents"), clusters, ["component"], "inner").drop(
            "component"
        )
    )

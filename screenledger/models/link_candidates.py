"""Candidate generation and field comparison for linking enrolments to inventory devices.

Candidates are generated by blocking on each combination of tag, site and client id. Within a block,
devices of the same kind and with the same missing fields are grouped. Each group is represented by
its most recently seen device, with the group size in `rivals`. A device that matches an enrolment
on more fields than the rest of its group is found separately by a more specific blocking key. The
best match is therefore always compared, while a placeholder tag or a very large site yields a few
low-confidence candidates instead of a Cartesian product.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null, unique_value_or_null
from screenledger.functions.text import normalize_tag
from screenledger.operators.joins import lookup
from screenledger.operators.near_matches import one_edit_pairs
from screenledger.sources.workspace import materialize

# Shared by clinics without a site and sites without a clinic, as they may be the same location.
_UNLISTED_SITE = "unlisted"
# Low-cardinality columns used alongside the blocking key to group devices.
_BLOCKING_COLUMNS = ("kind", "tagged", "has_client_id")


def enrolment_records(devices: DataFrame, clinics: DataFrame) -> DataFrame:
    """Return the `id`, `tag`, `site`, `kind` and `client_id` of each enrolment."""
    site = F.coalesce(F.col("cmh_id").cast("string"), F.lit(_UNLISTED_SITE))
    sites = clinics.select(F.col("id").alias("clinic_table_id"), site.alias("site"))
    return lookup(devices, sites, "clinic_table_id").select(
        "id",
        normalize_tag("asset_id").alias("tag"),
        "site",
        _normalize_device_type("type"),
        "client_id",
    )


def inventory_records(
    history: DataFrame, clinics: DataFrame, tag_types: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Return each historical `tag` and `site` per `ams_id`, with tag-derived device attributes.

    These include the registered `kind`, whether any of the device's tags appears in an enrolment
    (`claimed`), and the `client_id` enrolled under tags unique to the device.
    """
    listed_sites = clinics.selectExpr("cmh_id", "string(cmh_id) AS site").distinct()
    site = F.coalesce("site", F.when(not_null("cmh_id"), _UNLISTED_SITE))
    assignments = materialize(
        history.filter(not_null("ams_id"))
        .groupBy("ams_id", "asset_tag", "cmh_id")
        .agg(F.max("export_date").alias("last_seen"))
        .transform(lookup, listed_sites, "cmh_id")
        .select(
            "ams_id",
            normalize_tag("asset_tag").alias("tag"),
            site.alias("site"),
            "last_seen",
        )
    )
    registered_tags = tag_types.select(
        normalize_tag("tag").alias("tag"), _normalize_device_type("type_name")
    )
    enrolled_tags = enrolments.selectExpr("tag", "client_id", "true AS claimed")
    tag_attributes = (
        assignments.select("tag", "ams_id")
        .unionByName(registered_tags, allowMissingColumns=True)
        .unionByName(enrolled_tags, allowMissingColumns=True)
        .groupBy("tag")
        .agg(
            unique_value_or_null("kind").alias("kind"),
            F.when(
                unique_value_or_null("ams_id").isNotNull(),
                unique_value_or_null("client_id"),
            ).alias("client_id"),
            F.max("claimed").alias("claimed"),
        )
    )
    device_attributes = (
        lookup(assignments, tag_attributes, "tag")
        .groupBy("ams_id")
        .agg(
            unique_value_or_null("kind").alias("kind"),
            unique_value_or_null("client_id").alias("client_id"),
            (F.count("claimed") > 0).alias("claimed"),
            (F.count("tag") > 0).alias("tagged"),
        )
    )
    return lookup(assignments, device_attributes, "ams_id")


def find_candidate_pairs(enrolments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return candidate (`id`, `ams_id`) pairs with `rivals` and the tag edit distance in `edits`.

    An enrolment whose tag is not in the inventory is also matched against tags one edit away and
    against the unclaimed devices at its site.
    """
    known_tags = inventory.select("tag").filter(not_null("tag")).distinct()
    unmatched = materialize(lookup(enrolments, known_tags, "tag", "anti"))
    unknown_tags = unmatched.selectExpr("id", "site", "client_id", "tag AS name")
    corrections = one_edit_pairs(unknown_tags.select("name").distinct(), known_tags)
    corrected = materialize(lookup(unknown_tags, corrections, "name", "inner"))
    tag_variants = enrolments.selectExpr(
        "id", "site", "client_id", "tag", "0 AS edits"
    ).unionByName(corrected.selectExpr("id", "site", "client_id", "tag", "1 AS edits"))
    null_edits = {"edits": F.lit(None).cast("int")}
    blocking_passes = [
        (tag_variants, inventory, ["tag", "site", "client_id"]),
        (tag_variants, inventory, ["tag", "client_id"]),
        (tag_variants, inventory, ["tag", "site"]),
        (tag_variants, inventory, ["tag"]),
        (enrolments.withColumns(null_edits), inventory, ["client_id", "site"]),
        (enrolments.withColumns(null_edits), inventory, ["client_id"]),
        (unmatched.withColumns(null_edits), inventory.filter("NOT claimed"), ["site"]),
    ]
    candidates_per_pass = (
        lookup(left, _build_blocking_index(right, keys), keys, "inner").select(
            "id", "ams_id", "rivals", "edits"
        )
        for left, right, keys in blocking_passes
    )
    return (
        reduce(DataFrame.union, candidates_per_pass)
        .groupBy("id", "ams_id")
        .agg(F.min("rivals").alias("rivals"), F.min("edits").alias("edits"))
    )


def compare_fields(
    candidates: DataFrame, enrolments: DataFrame, inventory: DataFrame, fleet_size: int
) -> DataFrame:
    """Compute each pair's comparison levels and its probability of chance agreement (`by_luck`).

    Each `<field>_match` is `same`, `other`, `near` (tags only), or null if either value is missing.
    """
    fleet = inventory.select("ams_id", "kind", "client_id", "tagged").distinct()
    device_sites = inventory.select("ams_id", "site").distinct()
    devices = fleet.withColumnsRenamed(
        {"kind": "own_kind", "client_id": "own_client_id"}
    )
    pairs = (
        candidates.join(enrolments, "id")
        .transform(
            lookup,
            device_sites.withColumn("was_there", F.lit(True)),
            ["ams_id", "site"],
        )
        .transform(lookup, devices, "ams_id")
    )
    tag_match = (
        F.when(F.col("edits") == 0, "same")
        .when(F.col("edits") == 1, "near")
        .when(not_null("tag") & F.col("tagged"), "other")
    )
    match_columns = [tag_match.alias("tag_match")]
    u_probability = F.when(not_null("edits"), F.col("rivals") / fleet_size).otherwise(
        1.0
    )
    for field, population, is_match in [
        ("site", device_sites, F.when(not_null("site"), not_null("was_there"))),
        ("kind", fleet, F.expr("kind = own_kind")),
        ("client_id", fleet, F.expr("client_id = own_client_id")),
    ]:
        frequency = (F.count("*") / fleet_size).alias(f"{field}_share")
        pairs = lookup(pairs, population.groupBy(field).agg(frequency), field)
        match_columns.append(
            F.when(is_match, "same").when(~is_match, "other").alias(f"{field}_match")
        )
        u_probability *= F.when(is_match, F.col(f"{field}_share")).otherwise(1.0)
    return pairs.select(
        "id", "ams_id", "rivals", *match_columns, u_probability.alias("by_luck")
    )


def _normalize_device_type(column: str) -> Column:
    """Normalize to upper-case letters only, so `LinuxMediaPlayer` matches `LINUX_MEDIA_PLAYER`."""
    return F.regexp_replace(F.upper(column), "[^A-Z]", "").alias("kind")


def _build_blocking_index(inventory: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently seen `ams_id` and device count (`rivals`) per block and group."""
    latest_ams_id = F.max(F.struct("last_seen", "ams_id"))["ams_id"]
    return (
        inventory.withColumn("has_client_id", not_null("client_id"))
        .groupBy(*keys, *_BLOCKING_COLUMNS, "ams_id")
        .agg(F.max("last_seen").alias("last_seen"))
        .groupBy(*keys, *_BLOCKING_COLUMNS)
        .agg(latest_ams_id.alias("ams_id"), F.count("*").alias("rivals"))
        .drop(*_BLOCKING_COLUMNS)
    )

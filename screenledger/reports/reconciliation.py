"""Match closed support tickets to inventory devices and classify the unmatched tickets.

`closures` is the help desk's report of closed tickets, with manually entered asset names.
`tickets` is the ticket table, which provides the site id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.text import normalize_tag
from screenledger.operators.joins import lookup, salted_join, will_be_broadcast
from screenledger.operators.near_matches import one_edit_pairs
from screenledger.operators.sieves import sieve
from screenledger.sources.workspace import materialize

CLOSURE_COLUMNS = ("asset_name", "completed_date", "case_number")


def with_ticket_site(
    closures: DataFrame, tickets: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Deduplicate closures and add their ticket's `cmh_id`. `has_ticket` is null if unmatched."""
    sites = tickets.selectExpr("case_number", "cmh_id", "true AS has_ticket")
    return lookup(
        closures.select(*CLOSURE_COLUMNS, *extra_cols).distinct(), sites, "case_number"
    )


def reconcile_closed_cases(
    closures: DataFrame, tickets: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each closure to every device ever tagged with its exact asset name at the ticket's site.

    History rows whose tag matches no closure are filtered out during the scan, before any shuffle.
    If closures and tickets fit within Spark's broadcast threshold, they are broadcast directly.
    Otherwise the history is prefiltered with `sieve`, and a salted join handles skewed tags.
    Extra columns of `closures` are kept, prefixed with `export_` on a name collision.
    """
    device_cols = ("cmh_id", "ams_id", "asset_tag")
    extra_cols = [
        F.col(f"`{name}`").alias(
            f"export_{name}" if name.lower() in device_cols else name
        )
        for name in closures.columns
        if name not in CLOSURE_COLUMNS
    ]
    enriched = with_ticket_site(closures, tickets, F.struct(*extra_cols).alias("extra"))
    enriched = enriched.withColumn("asset_tag", F.col("asset_name"))
    keys = ["cmh_id", "asset_tag"]
    devices = history.select(*device_cols)
    if will_be_broadcast(closures) and will_be_broadcast(
        tickets.select("case_number", "cmh_id")
    ):
        devices = devices.join(
            closures.selectExpr("asset_name AS asset_tag"), "asset_tag", "semi"
        )
        matches = devices.distinct().join(F.broadcast(enriched), keys)
    else:
        devices = sieve(devices, "asset_tag", closures, "asset_name")
        matches = salted_join(enriched, devices.distinct(), keys)
    return matches.select(*CLOSURE_COLUMNS, "extra.*", *device_cols)


def unreconciled_tickets(
    closures: DataFrame, tickets: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the closures that `reconcile_closed_cases` drops, with the first matching `reason`."""
    tags = _site_tags(
        sieve(
            history, normalize_tag("asset_tag"), closures, normalize_tag("asset_name")
        )
    )
    exact_tags = tags.selectExpr("cmh_id", "asset_tag AS asset_name")
    tags_by_site = tags.selectExpr("cmh_id", "tag", "true AS at_site").distinct()
    global_tags = tags.selectExpr("tag", "true AS anywhere").distinct()
    reason = (
        F.when(F.isnull("has_ticket"), "no_ticket")
        .when(F.isnull("cmh_id"), "no_site")
        .when(F.isnull("tag"), "no_name")
        .when(F.col("at_site"), "spelling")
        .when(F.col("anywhere"), "other_site")
        .otherwise("unknown_tag")
    )
    return (
        with_ticket_site(closures, tickets)
        .transform(lookup, exact_tags, ["cmh_id", "asset_name"], "anti")
        .withColumn("tag", normalize_tag("asset_name"))
        .transform(lookup, tags_by_site, ["cmh_id", "tag"])
        .transform(lookup, global_tags, "tag")
        .select(*CLOSURE_COLUMNS, "cmh_id", reason.alias("reason"))
    )


def suggest_ticket_tags(
    closures: DataFrame, tickets: DataFrame, history: DataFrame
) -> DataFrame:
    """For each asset name with no match at its site, suggest that site's tags one edit away.

    Returns the candidate count and the lexicographically smallest candidate. Matching ignores case
    and surrounding spaces.
    """
    tags = (
        _site_tags(history)
        .select("cmh_id", "tag")
        .filter(not_null("cmh_id", "tag"))
        .distinct()
    )
    unmatched = materialize(
        with_ticket_site(closures, tickets)
        .select(
            "case_number",
            "asset_name",
            "cmh_id",
            normalize_tag("asset_name").alias("name"),
        )
        .filter(not_null("cmh_id", "name"))
        .transform(
            lookup, tags.withColumnRenamed("tag", "name"), ["cmh_id", "name"], "anti"
        )
        .distinct()
    )
    suggestions = (
        one_edit_pairs(unmatched.select("cmh_id", "name").distinct(), tags, ["cmh_id"])
        .groupBy("cmh_id", "name")
        .agg(F.count("*").alias("candidates"), F.min("tag").alias("suggested_tag"))
    )
    return (
        lookup(unmatched, suggestions, ["cmh_id", "name"])
        .drop("name")
        .fillna({"candidates": 0})
    )


def _site_tags(history: DataFrame) -> DataFrame:
    """Materialize distinct site and `asset_tag` pairs with a normalized `tag`, to avoid rescans."""
    pairs = (
        history.select("cmh_id", "asset_tag").filter(not_null("asset_tag")).distinct()
    )
    return materialize(pairs.withColumn("tag", normalize_tag("asset_tag")))

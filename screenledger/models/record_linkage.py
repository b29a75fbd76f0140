"""Probabilistic record linkage between device management enrolments and inventory devices.

Uses the Fellegi-Sunter (1969) model, with at most one true match per enrolment. Agreement on a
rarer value carries more weight. The m-probabilities (how often each field agrees on a true match)
are estimated by expectation maximisation (EM), so no labelled pairs are needed.
"""

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.models.link_candidates import (
    compare_fields,
    enrolment_records,
    find_candidate_pairs,
    inventory_records,
)
from screenledger.reports.dimensions import registered_types
from screenledger.sources.workspace import materialize

LINK_THRESHOLD = 0.8

# Field -> comparison level -> probability of that level given a true match (m-probability).
MatchProbabilities = Mapping[str, Mapping[str, float]]

_INITIAL_MATCH_PROBABILITIES: MatchProbabilities = {
    "tag_match": {"same": 0.8, "near": 0.1, "other": 0.1},
    "site_match": {"same": 0.8, "other": 0.2},
    "kind_match": {"same": 0.8, "other": 0.2},
    "client_id_match": {"same": 0.99, "other": 0.01},
}
# Prior probability that an enrolment's device is not among its candidates.
_NO_MATCH_PRIOR = 0.001
_CONVERGENCE_TOLERANCE = 0.001


def link_device_records(
    devices: DataFrame,
    clinics: DataFrame,
    history: DataFrame,
    registry: DataFrame,
    sku: DataFrame,
    sku_type: DataFrame,
    threshold: float = LINK_THRESHOLD,
) -> DataFrame:
    """Link each enrolment to an `ams_id`, with the match `probability` and primary `evidence`.

    Evidence is `tag`, `near_tag` (one edit), `client_id` (another enrolment of the same hardware)
    or `site` (the only compatible unclaimed device at the site). Enrolments below `threshold`
    stay unlinked but still report the probability of their best candidate.
    """
    enrolments = materialize(enrolment_records(devices, clinics))
    tag_types = registered_types(registry, sku, sku_type)
    inventory = materialize(inventory_records(history, clinics, tag_types, enrolments))
    fleet_size = inventory.select("ams_id").distinct().count()
    pairs = find_candidate_pairs(enrolments, inventory)
    comparisons = compare_fields(pairs, enrolments, inventory, fleet_size)
    no_match_rows = enrolments.select(
        "id",
        F.lit(_NO_MATCH_PRIOR * fleet_size + 1).alias("rivals"),
        F.lit(1.0).alias("by_luck"),
    )
    candidates = materialize(
        comparisons.unionByName(no_match_rows, allowMissingColumns=True)
    )

    evidence = (
        F.when(F.col("tag_match") == "same", "tag")
        .when(F.col("tag_match") == "near", "near_tag")
        .when(F.col("client_id_match") == "same", "client_id")
        .otherwise("site")
    )
    link = F.struct(
        F.expr("share / rivals AS probability"), "ams_id", evidence.alias("evidence")
    )
    best_links = (
        _with_posterior_share(candidates, fit_match_probabilities(candidates))
        .filter(not_null("ams_id"))
        .groupBy("id")
        .agg(F.max(link).alias("best"))
    )
    accepted_link = F.when(F.col("best.probability") >= threshold, F.col("best"))
    return devices.join(best_links, "id", "left").select(
        "id",
        "client_id",
        "asset_id",
        accepted_link["ams_id"].alias("ams_id"),
        F.zeroifnull("best.probability").alias("probability"),
        accepted_link["evidence"].alias("evidence"),
    )


def fit_match_probabilities(
    candidates: DataFrame, max_steps: int = 100
) -> MatchProbabilities:
    """Estimate the m-probabilities by running EM until convergence.

    Enrolments with identical comparison vectors are aggregated once up front, so each iteration
    shuffles only its totals. Warns if the estimates have not converged after `max_steps`.
    """
    candidate_sets = materialize(
        candidates.groupBy("id")
        .agg(F.sort_array(F.collect_list(_comparison_vector())).alias("options"))
        .groupBy("options")
        .count()
    )
    m_probs = _INITIAL_MATCH_PROBABILITIES
    for _ in range(max_steps):
        total_weight = F.aggregate(
            "options", F.lit(0.0), lambda acc, x: acc + _match_weight(x, m_probs)
        )
        posterior = _match_weight(F.col("option"), m_probs) / F.col("total")
        # Collects one row per comparison pattern of the four fields, 108 at most.
        patterns = (
            candidate_sets.withColumn("total", total_weight)
            .withColumn("option", F.explode("options"))
            .groupBy(*(f"option.{field}" for field in _INITIAL_MATCH_PROBABILITIES))
            .agg(F.sum(posterior * F.col("count")).alias("pairs"))
            .collect()
        )
        previous_probs = m_probs
        m_probs = {
            field: _estimate_field_probabilities(field, patterns)
            for field in _INITIAL_MATCH_PROBABILITIES
        }
        deltas = (
            abs(prob - previous_probs[field][level])
            for field, levels in m_probs.items()
            for level, prob in levels.items()
        )
        if max(deltas) < _CONVERGENCE_TOLERANCE:
            break
    else:
        warnings.warn(
            f"the linkage has not settled after {max_steps} steps", stacklevel=2
        )
    return m_probs


def _estimate_field_probabilities(field: str, patterns: list[Row]) -> dict[str, float]:
    """Estimate m-probabilities for `field`, using initial values as pseudocounts to avoid zeros."""
    smoothed_counts = {
        level: prior + sum(row.pairs for row in patterns if row[field] == level)
        for level, prior in _INITIAL_MATCH_PROBABILITIES[field].items()
    }
    return {
        level: count / sum(smoothed_counts.values())
        for level, count in smoothed_counts.items()
    }


def _with_posterior_share(
    candidates: DataFrame, m_probs: MatchProbabilities
) -> DataFrame:
    """Add `share`, the posterior probability of each candidate's device group per enrolment."""
    weight = _match_weight(_comparison_vector(), m_probs)
    return candidates.withColumn(
        "share", weight / F.sum(weight).over(Window.partitionBy("id"))
    )


def _comparison_vector() -> Column:
    """Build a struct of the comparison levels and odds that determine a candidate's weight."""
    return F.struct(*_INITIAL_MATCH_PROBABILITIES, F.expr("rivals / by_luck AS odds"))


def _match_weight(comparison: Column, m_probs: MatchProbabilities) -> Column:
    weight = comparison["odds"]
    for field, levels in m_probs.items():
        level_probs = (
            F.when(comparison[field] == level, prob) for level, prob in levels.items()
        )
        weight *= F.coalesce(*level_probs, F.lit(1.0))
    return weight

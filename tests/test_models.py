"""Test models for exact populations and labels, holdout accuracy and absence of data leakage."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from screenledger.models import case_closure, device_outage, site_forecast, ticket_cause
from screenledger.models.cutoffs import weekly_cutoffs
from screenledger.models.fleet_projection import fleet_state_projection
from screenledger.models.link_candidates import find_candidate_pairs
from screenledger.models.record_linkage import (
    fit_match_probabilities,
    link_device_records,
)
from screenledger.models.risk_factors import L2_PENALTY, TERMS
from screenledger.plans import defaults, models, models_sql
from screenledger.plans.shared_sql import EXTRACTED_ON
from screenledger.sources.inputs import read_table, read_tables
from tests.rows import down
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    at,
    frame,
    october,
    rows_of,
    sample_dir,
    fetch_sql_rows,
    write_inputs,
)

CLOSURES_SCORED_FROM = EXTRACTED_ON - defaults.CLOSURE_SCORING_WINDOW
FORECAST_CUTOFF = EXTRACTED_ON - defaults.FORECAST_LAG


@pytest.fixture
def large():
    return sample_dir("sf0.1")


@pytest.fixture
def small():
    return sample_dir("sf0.001")


def screen(day, ams_id, site=10):
    """Build an `assets_history` row showing a screen as installed on the given day of October."""
    return (
        at(october(day + 1)),
        ams_id,
        site,
        f"T{ams_id}",
        "Installed",
        "Waiting Room Screen",
    )


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()[np.array(labels) == 1]
    positives = len(ranks)
    negatives = len(labels) - len(ranks)
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def test_closure_probabilities_meet_auc_and_calibration_thresholds(spark, large):
    rows = rows_of(models.predict_case_closure(spark, large))
    assert_same_rows(
        [row[:3] for row in rows], fetch_sql_rows(large, models_sql.CLOSURE_LABELS)
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    labels, probabilities = zip(*(row[2:] for row in rows if row[2] is not None))
    assert area_under_roc(labels, probabilities) >= 0.7
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


def test_closure_probabilities_ignore_future_rows(spark, small):
    feed, accounts = read_tables(spark, small, "issue_daily", "accounts")
    up_to_cutoff = F.col("date") <= CLOSURES_SCORED_FROM + dt.timedelta(days=2)
    full_df, truncated_df = (
        case_closure.predict_case_closure(
            df, accounts, CLOSURES_SCORED_FROM, EXTRACTED_ON
        )
        for df in (feed, feed.where(up_to_cutoff))
    )
    assert_rows(
        truncated_df.drop("closed"), rows_of(full_df.where(up_to_cutoff).drop("closed"))
    )


def test_outage_risks_meet_auc_threshold(spark, large):
    rows = rows_of(models.predict_device_outage(spark, large))
    assert_same_rows(
        [row[:2] for row in rows], fetch_sql_rows(large, models_sql.OUTAGE_LABELS)
    )
    _, labels, risks = zip(*rows)
    assert all(0 <= risk <= 1 for risk in risks)
    assert area_under_roc(labels, risks) >= 0.6


def test_outage_risks_ignore_rows_after_cutoff(spark, small):
    history, feed, *lookups = read_tables(
        spark, small, "assets_history", "issue_daily", "accounts", "asset_registry"
    )
    truncated_tables = (
        history.where(F.to_date("export_date") <= FORECAST_CUTOFF),
        feed.where(F.col("date") <= FORECAST_CUTOFF),
    )
    full_df, truncated_df = (
        device_outage.predict_device_outage(*tables, *lookups, FORECAST_CUTOFF).drop(
            "failed"
        )
        for tables in ((history, feed), truncated_tables)
    )
    assert_rows(truncated_df, rows_of(full_df))


def test_forecast_outperforms_naive_baseline(spark, large):
    rows = sorted(rows_of(models.forecast_open_cases(spark, large)))
    expected = sorted(fetch_sql_rows(large, models_sql.SITE_COUNTS_AROUND_CUTOFF))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    forecast = np.array([row[3] for row in rows])
    actual, naive_forecast, level = np.array([row[2:] for row in expected]).T

    def weighted_squared_error(predicted):
        return ((predicted - actual) ** 2 / (1 + level)).sum()

    assert forecast.min() >= 0
    assert weighted_squared_error(forecast) <= 0.9 * weighted_squared_error(
        naive_forecast
    )


def test_forecast_ignores_rows_after_cutoff(spark, small):
    feed = read_table(spark, small, "issue_daily")
    full_df, truncated_df = (
        site_forecast.forecast_open_cases(df, FORECAST_CUTOFF).drop("actual")
        for df in (feed, feed.where(F.col("date") <= FORECAST_CUTOFF))
    )
    assert_rows(truncated_df, rows_of(full_df))


def test_weekly_cutoffs_cover_all_complete_non_empty_weeks(spark):
    feed = frame(spark, "issue_daily", down("A", 1, 8, 9, 99, 100))
    assert weekly_cutoffs(feed, october(99)) == [october(day) for day in (1, 8, 92, 99)]


def test_week_ahead_models_train_on_data_older_than_feature_lookback(spark):
    # The feeds differ only in outages 20 weeks before the cutoff, outside every feature's lookback.
    history = frame(
        spark, "assets_history", [screen(day, n) for day in (0, 140) for n in (1, 2)]
    )
    lookups = frame(spark, "accounts", []), frame(spark, "asset_registry", [])
    other_site_rows = down("Z", *range(1, 9), ams=9, site=11)
    cutoff, forecasts, risks = october(141), [], []
    for old_rows in (down("A", 2), down("A", *range(2, 9)) + down("B", 5, ams=2)):
        feed = frame(
            spark, "issue_daily", down("A", 1, 141) + other_site_rows + old_rows
        )
        forecast = site_forecast.forecast_open_cases(feed, cutoff).where("cmh_id = 10")
        forecasts.append(sum(row.forecast for row in forecast.collect()))
        (prediction,) = device_outage.predict_device_outage(
            history, feed, *lookups, cutoff
        ).collect()
        risks.append(prediction.risk)
    assert forecasts[0] < forecasts[1]
    assert risks[0] < risks[1]


@pytest.mark.parametrize(
    ("plan", "fitted", "statement"),
    [
        (models.predict_case_closure, "p_close", models_sql.CLOSURE_LABELS),
        (models.predict_device_outage, "risk", models_sql.OUTAGE_LABELS),
        (models.segment_sites, "segment", models_sql.SITE_PROFILES),
        (
            models.classify_ticket_cause,
            "predicted_cause",
            models_sql.TICKETS_TO_CLASSIFY,
        ),
        (
            models.forecast_open_cases,
            "forecast",
            f"SELECT cmh_id, date, actual FROM ({models_sql.SITE_COUNTS_AROUND_CUTOFF})",
        ),
    ],
    ids=["closure", "outage", "segments", "cause", "forecast"],
)
def test_models_score_exact_population_on_messy_inputs(
    spark, messy_dir, plan, fitted, statement
):
    result = plan(spark, messy_dir).where(F.isnotnull(fitted))
    assert_matches_sql(result.drop(fitted), messy_dir, statement)


@pytest.mark.parametrize("inputs", ["small", "messy_dir"])
def test_risk_factors_minimise_l2_regularised_loss(request, spark, inputs):
    input_dir = request.getfixturevalue(inputs)
    rows_by_term = {
        row.term: row for row in models.outage_risk_factors(spark, input_dir).collect()
    }
    screen_days = np.array(
        fetch_sql_rows(input_dir, models_sql.SCREEN_DAY_TERMS), float
    )
    features = screen_days[:, :-1]
    labels = screen_days[:, -1]
    assert {row.screen_days for row in rows_by_term.values()} == {len(labels)}
    coefficients = np.log([rows_by_term[term].odds_ratio for term in TERMS])
    gradient = (
        features.T @ (1 / (1 + np.exp(-features @ coefficients)) - labels) / len(labels)
    )
    gradient[1:] += 2 * L2_PENALTY * coefficients[1:]
    assert np.abs(gradient).max() < 1e-10


def test_fleet_without_outages_has_no_risk_factors_and_one_segment(spark, tmp_path):
    history = [screen(1, 1, site=10), screen(1, 2, site=11)]
    input_dir = write_inputs(tmp_path, assets_history=history, accounts=[(10, 3)])
    assert_rows(models.outage_risk_factors(spark, input_dir), [])
    assert_rows(
        models.segment_sites(spark, input_dir), [(10, 0.0, 0.0, 0), (11, 0.0, 0.0, 0)]
    )


def test_state_without_observed_transitions_is_absorbing(spark):
    history = frame(
        spark, "assets_history", [screen(day, n) for day in (1, 2) for n in (1, 2)]
    )
    feed = frame(spark, "issue_daily", [(october(2), "T2", 2)])
    expected = [
        (step, state, devices)
        for step, up in enumerate([1.0, 0.5, 0.25])
        for state, devices in [("up", up), ("down", 2 - up), ("idle", 0.0)]
    ]
    assert_rows(fleet_state_projection(history, feed, steps=2), expected)


def test_segments_are_compact_and_ordered_by_down_share(spark, large):
    sites = models.segment_sites(spark, large).toPandas()
    points = sites[["down_share", "onset_share"]].to_numpy()
    points = points / points.std(axis=0)
    assert set(sites.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [points[sites.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) == sites.segment).mean() >= 0.98
    inertia = squared_distances[np.arange(len(points)), sites.segment].sum()
    assert inertia <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()


def test_cause_classifier_meets_holdout_accuracy_threshold(spark, large):
    rows = (
        models.classify_ticket_cause(spark, large).where("cause IS NOT NULL").collect()
    )
    assert np.mean([row.cause == row.predicted_cause for row in rows]) >= 0.7


def test_cause_classifier_uses_full_note_and_is_case_insensitive(spark):
    # The notes are synthetic test data.
    notes = [
        ("wifi drops", "network"),
        ("wifi gone", "network"),
        ("el cable está roto", "power"),
        ("0x1f " * 9000 + "ESTÁ ROTO", None),
        (None, None),
    ]
    rows = [
        (ticket_id, 10, at(october(1)), None, *note)
        for ticket_id, note in enumerate(notes)
    ]
    tickets = frame(spark, "cases", rows)
    predictions = ticket_cause.classify_ticket_cause(tickets, october(2))
    assert_rows(predictions, [(3, None, "power"), (4, None, "network")])
    untrained_predictions = ticket_cause.classify_ticket_cause(tickets, october(1))
    assert [row.predicted_cause for row in untrained_predictions.collect()] == [
        None
    ] * 5


def test_cause_classifier_retains_rare_words_in_large_vocabulary(spark):
    # The notes and the log text embedded in them are synthetic test data.
    log = " ".join(map("".join, itertools.product("abcdefghijklmnopq", repeat=4)))
    notes = [
        (f"wifi {log}", "network"),
        (log, "network"),
        (f"unplugged {log}", "power"),
    ]
    notes += [(log, "power"), ("unplugged", None), ("wifi", None)]
    rows = [
        (ticket_id, 10, at(october(1)), None, *note)
        for ticket_id, note in enumerate(notes)
    ]
    predictions = ticket_cause.classify_ticket_cause(
        frame(spark, "cases", rows), october(2)
    )
    assert len(set(log.split())) > 1 << 16
    assert_rows(predictions, [(4, None, "power"), (5, None, "network")])


def test_linkage_matches_records_with_missing_or_mistyped_tags(spark, large):
    devices, *other_tables = read_tables(
        spark,
        large,
        "devices",
        "clinics",
        "assets_history",
        "asset_registry",
        "sku",
        "sku_type",
    )
    ground_truth_sql = """
        SELECT id, min(ams_id) FROM devices JOIN assets_history ON asset_tag = asset_id
        GROUP BY id HAVING count(DISTINCT ams_id) = 1
    """
    ground_truth = dict(fetch_sql_rows(large, ground_truth_sql))
    # Null out 1 in 40 tags and add a typo to another. Clear client_id so it cannot be matched on.
    tag_expr = "CASE id % 40 WHEN 0 THEN NULL WHEN 1 THEN overlay(asset_id, '#', 5) ELSE asset_id END"
    corrupted = devices.withColumns(
        {"asset_id": F.expr(tag_expr), "client_id": F.expr("string(NULL)")}
    )
    links = {
        row.id: row.ams_id
        for row in link_device_records(corrupted, *other_tables).collect()
    }
    assert len(links) == devices.count()
    for remainder, min_recall in [(0, 0.5), (1, 0.95), (2, 0.99)]:
        ids = [device_id for device_id in ground_truth if device_id % 40 == remainder]
        num_correct = sum(
            links[device_id] == ground_truth[device_id] for device_id in ids
        )
        assert num_correct >= min_recall * len(ids)
        assert num_correct >= 0.95 * sum(
            links[device_id] is not None for device_id in ids
        )


def test_linkage_resolves_reused_tag_by_site_and_leaves_placeholder_unmatched(
    spark, tmp_path
):
    def get_tag(n):
        return "REUSED" if n < 2 else "TBD" if n < 6 else f"T{n}{n}{n}"

    def get_site(n):
        return 99 if 2 <= n < 6 else n

    devices = [
        (100 + n, f"hw{n}", get_tag(n), "Tablet", get_site(n)) for n in range(60)
    ]
    input_dir = write_inputs(
        tmp_path,
        assets_history=[
            (at(october(1)), n, get_site(n), get_tag(n)) for n in range(60)
        ],
        clinics=[(n, n) for n in range(100)],
        devices=[*devices, (200, "hw9", None, "Tablet", None)],
    )
    links = models.link_device_records(spark, input_dir).where("id < 107 OR id = 200")
    expected = [
        (100, 0, "tag"),
        (101, 1, "tag"),
        (106, 6, "tag"),
        (200, 9, "client_id"),
    ]
    expected += [(device_id, None, None) for device_id in range(102, 106)]
    assert_rows(links.select("id", "ams_id", "evidence"), expected)


def test_linkage_resolves_shared_tag_at_same_site_by_device_type(spark, tmp_path):
    platforms = ["Linux", "Android"]
    history = [(at(october(1)), n, n // 2, f"T{n}-{n}-{n}") for n in range(60)]
    devices = [
        (n, None, f"T{n}-{n}-{n}", f"{platforms[n % 2]}MediaPlayer", n // 2)
        for n in range(60)
    ]
    input_dir = write_inputs(
        tmp_path,
        assets_history=history + [(at(october(2 + n)), n, 0, "SHARED") for n in (0, 1)],
        devices=[(*row[:2], "SHARED", *row[3:]) for row in devices[:2]] + devices[2:],
        asset_registry=[(tag, n % 2) for _, n, _, tag in history],
        sku=[(0, 0), (1, 1)],
        sku_type=[
            (n, f"{platform.upper()}_MEDIA_PLAYER")
            for n, platform in enumerate(platforms)
        ],
        clinics=[(n, n) for n in range(30)],
    )
    links = models.link_device_records(spark, input_dir)
    assert_rows(links.select("id", "ams_id"), [(n, n) for n in range(60)])


def test_candidate_pairs_stay_bounded_for_common_placeholder_tag(spark):
    records = spark.range(3000).selectExpr(
        "id",
        "'TBD' AS tag",
        "'1' AS site",
        "string(id % 2) AS kind",
        "string(id) AS client_id",
    )
    inventory = records.selectExpr(
        "* EXCEPT (id)",
        "id AS ams_id",
        "id AS last_seen",
        "true AS claimed",
        "true AS tagged",
    )
    candidates = find_candidate_pairs(records, inventory).collect()
    assert len(candidates) <= 3 * 3000
    assert sum(row.id == row.ams_id and row.rivals == 1 for row in candidates) == 3000


def test_linkage_warns_when_not_converged(spark):
    fields = ("tag", "site", "kind", "client_id")
    candidates = spark.range(9).selectExpr(
        "id",
        "1D AS rivals",
        "1D AS by_luck",
        *(f"'same' AS {name}_match" for name in fields),
    )
    with pytest.warns(UserWarning, match="not settled"):
        fit_match_probabilities(candidates, max_steps=1)

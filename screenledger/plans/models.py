"""Plans for the prediction, forecasting and clustering models."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from screenledger import clock
from screenledger.models import (
    case_closure,
    device_outage,
    fleet_projection,
    record_linkage,
    risk_factors,
    site_forecast,
    site_segments,
    ticket_cause,
)
from screenledger.plans.defaults import (
    CLOSURE_SCORING_WINDOW,
    FORECAST_LAG,
    TICKET_SCORING_WINDOW,
)
from screenledger.sources.inputs import read_table, read_tables
from screenledger.sources.workspace import keeps_only_result

_SCREEN_DAYS = ("assets_history", "issue_daily")
_HARDWARE = ("asset_registry", "sku", "sku_type")


@keeps_only_result
def predict_case_closure(
    spark: SparkSession,
    data_dir: str,
    *,
    scored_from: dt.date | None = None,
    today: dt.date | None = None,
) -> DataFrame:
    """Predict the probability that each recent open case closes by the next day."""
    today = today or clock.today()
    scored_from = scored_from or today - CLOSURE_SCORING_WINDOW
    feed, accounts = read_tables(spark, data_dir, "issue_daily", "accounts")
    return case_closure.predict_case_closure(feed, accounts, scored_from, today)


@keeps_only_result
def predict_device_outage(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date | None = None
) -> DataFrame:
    """Predict the probability of an outage within a week for each online screen."""
    cutoff = cutoff or clock.today() - FORECAST_LAG
    tables = read_tables(spark, data_dir, *_SCREEN_DAYS, "accounts", "asset_registry")
    return device_outage.predict_device_outage(*tables, cutoff)


@keeps_only_result
def forecast_open_cases(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date | None = None
) -> DataFrame:
    """Forecast each site's open cases for the next seven days."""
    cutoff = cutoff or clock.today() - FORECAST_LAG
    return site_forecast.forecast_open_cases(
        read_table(spark, data_dir, "issue_daily"), cutoff
    )


@keeps_only_result
def outage_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate screen outage odds ratios for the ranking, weekend and platform features."""
    tables = read_tables(spark, data_dir, *_SCREEN_DAYS, "accounts", *_HARDWARE)
    return risk_factors.outage_risk_factors(*tables)


def fleet_state_projection(
    spark: SparkSession, data_dir: str, *, steps: int = fleet_projection.PROJECTED_DAYS
) -> DataFrame:
    """Project daily device counts for the up, down and idle states."""
    tables = read_tables(spark, data_dir, *_SCREEN_DAYS)
    return fleet_projection.fleet_state_projection(*tables, steps)


@keeps_only_result
def segment_sites(
    spark: SparkSession, data_dir: str, *, segments: int = site_segments.SEGMENTS
) -> DataFrame:
    """Cluster sites by screen downtime and outage frequency."""
    return site_segments.segment_sites(
        *read_tables(spark, data_dir, *_SCREEN_DAYS), segments
    )


@keeps_only_result
def classify_ticket_cause(
    spark: SparkSession, data_dir: str, *, scored_from: dt.date | None = None
) -> DataFrame:
    """Predict the cause of recent and unlabelled tickets from their descriptions."""
    scored_from = scored_from or clock.today() - TICKET_SCORING_WINDOW
    tickets = read_table(
        spark, data_dir, "cases", needs=["opened_at", "description", "cause"]
    )
    return ticket_cause.classify_ticket_cause(tickets, scored_from)


@keeps_only_result
def link_device_records(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = record_linkage.LINK_THRESHOLD,
) -> DataFrame:
    """Link each device-management enrolment to its inventory device."""
    tables = read_tables(
        spark, data_dir, "devices", "clinics", "assets_history", *_HARDWARE
    )
    return record_linkage.link_device_records(*tables, threshold)

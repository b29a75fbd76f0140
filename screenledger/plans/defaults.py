"""Default plan parameters. The current date and time come from `screenledger.clock`."""

import datetime as dt

from pyspark.sql import SparkSession

from screenledger import clock
from screenledger.functions.dates import ONE_DAY
from screenledger.sources.workspace import new_work_dir

# The first date for which outage rates are reported.
REPORTED_SINCE = dt.date(2020, 10, 8)

# Lookback windows that the closure and cause models hold out from training for scoring.
CLOSURE_SCORING_WINDOW = dt.timedelta(days=13)
TICKET_SCORING_WINDOW = dt.timedelta(days=20)

# Backdate the week-ahead forecasts so that predictions can be compared with actuals.
FORECAST_LAG = dt.timedelta(days=7)


def start_of_last_month(as_of_date: dt.date | None = None) -> dt.date:
    """Return the first day of last month, the cutoff between initial and incremental loads."""
    return ((as_of_date or clock.today()).replace(day=1) - ONE_DAY).replace(day=1)


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for `name` under `output_dir`, or a new shared work directory if unset."""
    return f"{output_dir}/{name}" if output_dir else new_work_dir(spark, name)

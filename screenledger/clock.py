"""Reference time for a run. Plans read it once and pass it to the reports."""

import datetime as dt
import os

# Environment variable holding an ISO timestamp. A scheduler sets it to replay a past run.
NOW_ENV_VAR = "SCREENLEDGER_NOW"


def now() -> dt.datetime:
    """Return the current UTC time, or the override from `NOW_ENV_VAR` if set."""
    override = os.environ.get(NOW_ENV_VAR)
    return parse(override) if override else dt.datetime.now(dt.UTC).replace(tzinfo=None)


def today() -> dt.date:
    """Return the date of `now()`."""
    return now().date()


def parse(text: str) -> dt.datetime:
    """Parse an ISO timestamp into a naive UTC datetime, consistent with the input tables."""
    parsed = dt.datetime.fromisoformat(text)
    return parsed.astimezone(dt.UTC).replace(tzinfo=None) if parsed.tzinfo else parsed

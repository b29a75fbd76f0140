"""Markov chain projection of device counts in the up, down and idle (out of service) states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.operators.day_masks import (
    block_of_date,
    has_date,
    previous_day_mask,
    pack_days,
    total_days,
)
from screenledger.reports.dimensions import is_installed
from screenledger.reports.screen_days import (
    exports,
    with_effective_date,
    with_down_days,
)

PROJECTED_DAYS = 30

# Maps each state to the SQL bitmask of the days a device spends in it.
_STATES = {
    "up": "installed & ~down",
    "down": "installed & down",
    "idle": "days & ~installed",
}


def fleet_state_projection(
    history: DataFrame, feed: DataFrame, steps: int = PROJECTED_DAYS
) -> DataFrame:
    """Project expected device counts per state from the last export (step 0) to `steps` days ahead.

    Transition probabilities are estimated from observed transitions between consecutive days. A
    state with no observed outgoing transitions, including to itself, is treated as absorbing.
    """

    def transition_probability_sql(source: str, target: str) -> str:
        outgoing_total = " + ".join(f"{source}_to_{state}" for state in _STATES)
        return f"coalesce(try_divide({source}_to_{target}, {outgoing_total}), {int(source == target)})"

    def next_count_sql(target: str) -> str:
        inflows = (
            f"element_at(path, -1).{state} * {transition_probability_sql(state, target)}"
            for state in _STATES
        )
        return f"{' + '.join(inflows)} AS {target}"

    initial_counts = ", ".join(f"double({state}) AS {state}" for state in _STATES)
    projection_sql = (
        f"aggregate(array_repeat(0, {steps}), array(struct({initial_counts})), "
        f"(path, _) -> array_append(path, struct({', '.join(map(next_count_sql, _STATES))})))"
    )
    return (
        _count_state_transitions(history, feed)
        .selectExpr(f"posexplode({projection_sql}) AS (step, devices)")
        .select("step", "devices.*")
        .unpivot("step", list(_STATES), "state", "expected_devices")
    )


def _count_state_transitions(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row with last-day device counts per state and all `<state>_to_<state>` counts."""
    dated_history = with_effective_date(history).withColumn(
        "in_service", is_installed()
    )
    is_last_block = F.col("block") == block_of_date()
    return (
        pack_days(dated_history.filter(not_null("ams_id")), ["ams_id", "in_service"])
        .groupBy("ams_id", "block")
        .agg(
            F.bit_or("days").alias("days"),
            F.expr("bit_or(if(in_service, days, 0)) AS installed"),
        )
        .transform(with_down_days, feed)
        .selectExpr(
            "ams_id",
            "block",
            *(f"{mask} AS {state}" for state, mask in _STATES.items()),
        )
        .withColumns(
            {f"was_{state}": previous_day_mask(state, "ams_id") for state in _STATES}
        )
        .withColumn("date", exports(history).agg(F.max("date")).scalar())
        .agg(
            *(
                F.count_if(is_last_block & has_date(state)).alias(state)
                for state in _STATES
            ),
            *(
                total_days(f"was_{source} & {target}").alias(f"{source}_to_{target}")
                for source in _STATES
                for target in _STATES
            ),
        )
    )

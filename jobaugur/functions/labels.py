"""Map a job's final state to a training label. State matching is exact, including case and whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobaugur.settings import Rules


def label(rules: Rules) -> Column:
    """Return 1 for a failure, 0 for a success and null for any other ``exitcode``."""
    state = F.col("exitcode")
    return F.when(state.isin(*rules.positive_states), 1).when(
        state.isin(*rules.negative_states), 0
    )


def has_eligible_state(rules: Rules) -> Column:
    """Check whether a reading is eligible for labeled features: its state is neither null nor a dropped state."""
    state = F.col("exitcode")
    return state.isNotNull() & ~state.isin(*rules.dropped_states)


def label_rule_name(rules: Rules) -> Column:
    """Return the name of the label rule that applies to ``exitcode``."""
    state = F.col("exitcode")
    return (
        F.when(state.isNull(), "missing")
        .when(state.isin(*rules.positive_states), "positive")
        .when(state.isin(*rules.negative_states), "negative")
        .when(state.isin(*rules.dropped_states), "dropped")
        .otherwise("unlisted")
    )

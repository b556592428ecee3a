"""Expressions that check a crop's resource requirements against a farmer's ``limits``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.rules import Rule

TOTAL_COST_SQL = "(seed_cost_usd + fertilizer_cost_usd)"

# Rules that exclude crops exceeding a farmer's limits. A null limit or an unknown crop never triggers an exclusion.
EXCLUSION_RULES = {
    "cost": Rule(
        f"{TOTAL_COST_SQL} > limits.max_budget", "it costs $%1$d, more than your budget"
    ),
    "labor": Rule(
        "labor_days > limits.max_labor",
        "it takes %2$d days of work, more than you have",
    ),
    "irrigation": Rule(
        "irrigation_needed AND NOT limits.irrigation", "it needs irrigation"
    ),
    "wait": Rule(
        "harvest_months > limits.max_wait",
        "its harvest is %3$d months away, longer than you can wait",
    ),
}
# Positional format arguments for the messages above.
RESOURCE_REQUIREMENTS_SQL = f"array({TOTAL_COST_SQL}, labor_days, harvest_months)"

# Conditions that flag high-investment crops. Thresholds are in US dollars and months.
INVESTMENT_FLAGS = {
    "high_cost": f"{TOTAL_COST_SQL} > 150",
    "long_term": "harvest_months > 6",
    "resource_intensive": f"{TOTAL_COST_SQL} > 150 OR harvest_months > 12",
}


def cost_plan_columns() -> list[Column]:
    """Return cost, labour, harvest time, irrigation, market access and investment flags; null for an unknown crop."""
    return [
        F.expr(f"{TOTAL_COST_SQL} AS total_cost_usd"),
        *map(
            F.col,
            ("labor_days", "harvest_months", "irrigation_needed", "market_access"),
        ),
        *[
            F.expr(f"{condition} AS {name}")
            for name, condition in INVESTMENT_FLAGS.items()
        ],
    ]

"""Define, load and apply scenarios: ordering policies with their delivery conditions."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.order_rules import LIMIT_FIELDS, build_policy_struct
from larder.functions.parsing import finite_or_null
from larder.schemas import SERIES_KEYS
from larder.settings import OrderPolicy, PolicyMode, ReplaySettings

logger = logging.getLogger(__name__)

_UNKNOWN_MODE_WARNING = (
    "policy %s has the unknown mode %r; all %d such policies count as balanced"
)


@dataclass(frozen=True)
class Scenario:
    """An ordering policy with its lead time and initial stock."""

    policy: OrderPolicy = OrderPolicy()
    lead_time_days: int = ReplaySettings.lead_time_days
    initial_stock: float = ReplaySettings.initial_stock
    policy_id: int = 0

    def literals(self) -> dict[str, Column]:
        """Return the settings as literal columns, keyed by policy table column name."""
        settings = {
            "policy_id": self.policy_id,
            "policy_mode": str(self.policy.mode),
            **{name: getattr(self.policy, name) for name in LIMIT_FIELDS},
            "lead_time_days": self.lead_time_days,
            "initial_stock": float(self.initial_stock),
        }
        return {name: F.lit(value) for name, value in settings.items()}


# A short sequence of Scenario objects, an array column, or a DataFrame of any size.
Scenarios = Sequence[Scenario] | Column | DataFrame


def resolve_scenarios(policies: DataFrame, max_inline: int = 256) -> Scenarios:
    """Return the same scenarios as :func:`read_scenarios`, in the form that is cheapest to apply.

    Up to ``max_inline`` scenarios are inlined as a constant array to avoid a join. Larger sets
    remain a DataFrame. Both forms give the same results.
    """
    scenario = F.struct(*_scenario_columns_with_defaults())
    head = policies.select(F.to_json(scenario), _unknown_mode()).take(max_inline + 1)
    if len(head) > max_inline:
        return read_scenarios(policies)
    unknown_mode_policies = [policy for _, policy in head if policy is not None]
    if unknown_mode_policies:
        logger.warning(
            _UNKNOWN_MODE_WARNING, *unknown_mode_policies[0], len(unknown_mode_policies)
        )
    [array_field] = policies.select(F.array(scenario)).schema
    return F.from_json(
        F.lit(f"[{','.join(text for text, _ in head)}]"), array_field.dataType
    )


def read_scenarios(policies: DataFrame) -> DataFrame:
    """Convert a policy table to scenarios. Nulls use defaults; unknown modes become balanced."""
    unknown_count, example = policies.agg(
        F.count(_unknown_mode()), F.min(_unknown_mode())
    ).first()
    if unknown_count:
        logger.warning(_UNKNOWN_MODE_WARNING, *example, unknown_count)
    return policies.select(_scenario_columns_with_defaults())


def _has_known_mode() -> Column:
    return F.lower("policy_mode").isin([str(mode) for mode in PolicyMode])


def _unknown_mode() -> Column:
    return F.when(~_has_known_mode(), F.struct("policy_id", "policy_mode"))


def _scenario_columns_with_defaults() -> list[Column]:
    normalized = {"policy_mode": F.when(_has_known_mode(), F.lower("policy_mode"))}
    defaults = Scenario().literals().items()
    return _scenario_columns(
        {
            name: F.coalesce(normalized.get(name, name), value)
            for name, value in defaults
        }
    )


def expand_scenarios(df: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Repeat each row once per scenario, with the scenario's columns added.

    Adds ``policy_id``, ``policy_mode``, ``terms``, ``lead_time_days`` and ``initial_stock``.
    """
    if isinstance(scenarios, DataFrame):
        return _cross_join_scenarios(df, scenarios)
    if isinstance(scenarios, Column):
        return df.select("*", F.inline(scenarios))
    if not scenarios:
        return expand_scenarios(df, [Scenario()]).limit(0)
    scenario_cols = [_scenario_columns(scenario.literals()) for scenario in scenarios]
    if len(scenario_cols) == 1:
        return df.select("*", *scenario_cols[0])
    return df.select(
        "*", F.inline(F.array(*(F.struct(*columns) for columns in scenario_cols)))
    )


def _cross_join_scenarios(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Cross join via a salt key, replicating scenarios per salt. Spark broadcasts them if small."""
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = scenarios.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted = df.withColumn("_share", F.pmod(F.hash(*SERIES_KEYS), F.lit(num_salts)))
    return salted.join(replicated, "_share").drop("_share")


def _scenario_columns(settings: Mapping[str, Column]) -> list[Column]:
    """Build the scenario columns, clamping a negative lead time or initial stock to zero."""
    return [
        settings["policy_id"].cast("long").alias("policy_id"),
        settings["policy_mode"].alias("policy_mode"),
        build_policy_struct(
            settings["policy_mode"], *(settings[name] for name in LIMIT_FIELDS)
        ).alias("terms"),
        F.greatest(settings["lead_time_days"], F.lit(0)).alias("lead_time_days"),
        F.greatest(finite_or_null(settings["initial_stock"]), F.lit(0.0)).alias(
            "initial_stock"
        ),
    ]

"""Hospital enforcement reports: compliance status, case timelines, backlog and escalations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitscope import rules
from remitscope.functions.parsing import parse_date
from remitscope.functions.text import all_of, is_non_empty, normalize_text
from remitscope.operators.grouping import deduplicate_by_key

_HOSPITAL_KEY = ("hospital_name", "address", "city", "state")


def outcome_rank() -> Column:
    """Return the untrimmed action's 1-based outcome rank: 0 if unrecognised, null if null."""
    outcomes = F.lit([outcome.lower() for outcome in rules.ENFORCEMENT_OUTCOMES])
    return F.array_position(outcomes, F.lower("action")).cast("int")


def filter_enforcement(
    actions: DataFrame, state: str | None = rules.HOME_STATE
) -> DataFrame:
    """Filter actions to recognised outcomes in ``state``, or in all states if it is None.

    Matching is case-insensitive and does not trim whitespace.
    """
    recognised = actions.filter(outcome_rank() > 0)
    return (
        recognised
        if state is None
        else recognised.filter(F.lower("state") == state.lower())
    )


def hospitals_by_status(actions: DataFrame) -> DataFrame:
    """Count hospitals by state and highest-ranked outcome, with their share of the state total."""
    state_window = Window.partitionBy(
        "state"
    )  # Each partition has at most one row per outcome.
    return (
        _hospital_outcomes(actions)
        .groupBy(*_HOSPITAL_KEY)
        .agg(F.max("rank").alias("rank"))
        .groupBy("state", _outcome_for_rank(F.col("rank")).alias("compliance_status"))
        .agg(F.count("*").alias("hospitals"))
        .withColumn(
            "share_of_state", F.col("hospitals") / F.sum("hospitals").over(state_window)
        )
    )


def hospital_latest_status(actions: DataFrame) -> DataFrame:
    """Return each hospital's latest and highest-ranked outcomes. Invalid dates sort as earliest."""
    return (
        _hospital_outcomes(actions)
        .groupBy(*_HOSPITAL_KEY)
        .agg(
            F.max(F.struct("day", "rank")).alias("latest"),
            F.max("rank").alias("highest"),
        )
        .select(
            *_HOSPITAL_KEY,
            _outcome_for_rank(F.col("latest.rank")).alias("latest_status"),
            F.col("latest.day").alias("status_date"),
            _outcome_for_rank(F.col("highest")).alias("highest_status"),
            (F.col("latest.rank") != F.col("highest")).alias("differs"),
        )
    )


def case_steps(
    actions: DataFrame, case_keys: tuple[str, ...] = ("case_id",)
) -> DataFrame:
    """Return trimmed, lower-cased ``case_keys`` and ``action`` columns with the parsed ``day``.

    Rows with a blank key, a blank action or no valid date are dropped.
    """
    text_cols = [*case_keys, "action"]
    steps = actions.select(
        *[normalize_text(name).alias(name) for name in text_cols],
        parse_date("date_of_action").alias("day"),
    )
    return steps.filter(
        all_of(is_non_empty(name) for name in text_cols) & F.isnotnull("day")
    )


def case_timelines(actions: DataFrame) -> DataFrame:
    """Return each case's ordered sequence of distinct steps and, if closed, its days to close."""
    # Deduplicate before aggregating so collect_list holds only the steps that appear in the path.
    action_path = F.sort_array(F.collect_list(F.struct("day", "action")))["action"]
    return (
        case_steps(actions)
        .distinct()
        .groupBy("case_id")
        .agg(
            *_open_close_aggregates(),
            F.count("*").alias("n_steps"),
            F.array_join(action_path, " > ").alias("action_path"),
        )
        .select(
            "case_id",
            "opened_on",
            "closed_on",
            F.datediff("closed_on", "opened_on").alias("days_to_close"),
            "n_steps",
            "action_path",
        )
    )


def open_cases_by_month(actions: DataFrame) -> DataFrame:
    """Count opened, closed and still-open cases by state and month, up to the data's last month."""
    steps = case_steps(actions, ("state", "case_id"))
    last_day = steps.agg(F.max("day")).scalar()
    monthly_counts = (
        steps.groupBy("state", "case_id")
        .agg(*_open_close_aggregates())
        .unpivot("state", ["opened_on", "closed_on"], "event", "day")
        .filter(F.isnotnull("day"))
        .groupBy("state", F.trunc("day", "month").alias("active_month"))
        .agg(
            F.count_if(F.col("event") == "opened_on").alias("opened"),
            F.count_if(F.col("event") == "closed_on").alias("closed"),
        )
    )
    # Forward-fill the backlog over months without events, up to the state's next active month.
    month_window = Window.partitionBy("state").orderBy("active_month")
    covers_until = F.coalesce(
        F.date_sub(F.lead("active_month").over(month_window), 1), "last_day"
    )
    months = F.sequence("active_month", "covers_until", F.expr("INTERVAL 1 MONTH"))
    is_active = F.col("month_start") == F.col("active_month")
    return (
        monthly_counts.withColumn("last_day", last_day)
        .withColumns(
            {
                "covers_until": covers_until,
                "still_open": F.sum(F.col("opened") - F.col("closed")).over(
                    month_window
                ),
            }
        )
        .withColumn("month_start", F.explode(months))
        .select(
            "state",
            "month_start",
            F.when(is_active, F.col("opened")).otherwise(0).alias("opened"),
            F.when(is_active, F.col("closed")).otherwise(0).alias("closed"),
            "still_open",
        )
    )


def escalations(actions: DataFrame, within_days: int = 90) -> DataFrame:
    """Join each warning to escalations in the same case up to ``within_days`` days later.

    Supports batch and streaming input. The join key includes a date bucket as well as the case ID,
    so steps in a long-running case are compared only with those close in time.
    """

    def get_distinct_steps(*action_types: str) -> DataFrame:
        steps = case_steps(actions).filter(F.col("action").isin(*action_types))
        date_bucket = F.floor(F.unix_date("day") / (within_days + 1))
        return deduplicate_by_key(steps, steps.columns).withColumn(
            "period", date_bucket
        )

    warning_steps = get_distinct_steps(rules.WARNING_ACTION).selectExpr(
        "case_id", "day AS warned_on", "explode(array(period, period + 1)) AS period"
    )
    escalation_steps = get_distinct_steps(*rules.ESCALATING_ACTIONS).selectExpr(
        "case_id", "day AS escalated_on", "action AS escalation", "period"
    )
    return (
        warning_steps.join(escalation_steps, ["case_id", "period"])
        .withColumn("days_after", F.datediff("escalated_on", "warned_on"))
        .filter(F.col("days_after").between(0, within_days))
        .drop("period")
    )


def _hospital_outcomes(actions: DataFrame) -> DataFrame:
    return (
        filter_enforcement(actions, state=None)
        .filter(F.isnotnull("hosp_name"))
        .select(
            normalize_text("hosp_name").alias("hospital_name"),
            normalize_text("hosp_address").alias("address"),
            normalize_text("city").alias("city"),
            F.lower("state").alias("state"),
            outcome_rank().alias("rank"),
            parse_date("date_of_action").alias("day"),
        )
    )


def _outcome_for_rank(rank: Column) -> Column:
    return F.element_at(F.lit(list(rules.ENFORCEMENT_OUTCOMES)), rank)


def _open_close_aggregates() -> list[Column]:
    """Build the ``opened_on`` and ``closed_on`` aggregates over a case's steps.

    A case is closed if a closing action falls on its latest action date.
    """
    last_closing_date = F.max(
        F.when(F.col("action").isin(*rules.CLOSING_ACTIONS), F.col("day"))
    )
    closed_on = F.when(last_closing_date == F.max("day"), last_closing_date)
    return [F.min("day").alias("opened_on"), closed_on.alias("closed_on")]

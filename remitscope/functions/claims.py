"""Claim-level column expressions: dollar totals, collection rate and amount validation rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data quality violation predicates. The first two flag impossible amounts and reject the claim.
AMOUNT_RULES = {
    "paid_above_billed": "paid_amount > billed_amount",
    "allowed_above_billed": "allowed_amount > billed_amount",
    "paid_above_allowed": "paid_amount > allowed_amount",
    "zero_billed": "billed_amount = 0",
}
REJECTING_RULES = ("paid_above_billed", "allowed_above_billed")


def total_amount(amount: Column | str) -> Column:
    """Return the claim's dollar total: the per-service average ``amount`` times the service count."""
    return F.col("total_services") * (
        F.col(amount) if isinstance(amount, str) else amount
    )


def violates_rule(rule: str) -> Column:
    """Return whether the claim violates ``AMOUNT_RULES[rule]``. Null amounts are not violations."""
    return F.expr(f"coalesce({AMOUNT_RULES[rule]}, false)")


def is_rejected() -> Column:
    """Return whether the paid or allowed amount exceeds the billed amount. Never null."""
    return violates_rule("paid_above_billed") | violates_rule("allowed_above_billed")


def is_valid() -> Column:
    """Return whether the paid and allowed amounts are both at most the billed amount.

    This is not the negation of :func:`is_rejected`: a claim with a null amount can be neither.
    """
    return F.expr("paid_amount <= billed_amount AND allowed_amount <= billed_amount")


def claim_collection_rate() -> Column:
    """Return the claim's unweighted paid-to-billed ratio, or null if the billed amount is zero."""
    return F.expr("try_divide(double(paid_amount), double(billed_amount))")

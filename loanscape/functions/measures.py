"""Monetary portfolio measures shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from loanscape.schema import TOTAL

# The expression summed for each measure. total_repaid skips loans where either amount is null.
AMOUNTS = {
    "total_commitment": "original_principal_amount",
    "total_cancelled": "cancelled_amount",
    "total_disbursed": "disbursed_amount",
    "total_undisbursed": "undisbursed_amount",
    "total_repaid": "repaid_to_bank + repaid_third_party",
    "total_due": "borrowers_obligation",
}
HEADLINE_MEASURES = ("total_commitment", "total_disbursed", "total_due")
EXPOSURE_MEASURES = ("total_disbursed", "total_repaid", "total_due")

# A loan's outstanding principal. Unlike the obligation, it excludes the exchange adjustment.
PRINCIPAL_DUE = "due_to_bank + due_third_party"


def totals(*names: str) -> list[Column]:
    """Return sums of the named measures over loan rows; each is null if it has no values."""
    return [_sum_amount(AMOUNTS[name], name) for name in names]


def grand_totals(*names: str) -> list[Column]:
    """Return sums of the named subtotal columns, keeping their names."""
    return [_sum_amount(name, name) for name in names]


def _sum_amount(amount_expr: str, alias: str) -> Column:
    return expr(f"CAST(sum({amount_expr}) AS {TOTAL.simpleString()}) AS {alias}")

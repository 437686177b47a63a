"""Column expressions shared by the operators.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from vatlens.functions.accounts import account_number, is_trade, is_vat_account, is_base_account, whole_number
from vatlens.functions.amounts import (
    exact_fx_vat,
    round_half_away,
    saldo,
    saldo_fx,
    saldo_vat,
    saldo_vat_fx,
    side_sum,
)
from vatlens.functions.text import digits_only, normalized_name

__all__ = [
    "account_number",
    "digits_only",
    "exact_fx_vat",
    "is_base_account",
    "is_trade",
    "is_vat_account",
    "normalized_name",
    "round_half_away",
    "saldo",
    "saldo_fx",
    "saldo_vat",
    "saldo_vat_fx",
    "side_sum",
    "whole_number",
]

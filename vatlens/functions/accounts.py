"""Account numbers and account classes.

Account ids arrive as text and can be zero-padded ("016000") or malformed
("40260O"). They are classified once through :func:`whole_number`, so a padded
id compares like its number and a malformed one falls in no class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatlens.rules import DEFAULT_RULES, LedgerRules

_DIGITS = r"^[0-9]+\z"


def whole_number(c: Column | str, type_name: str = "bigint") -> Column:
    """The text as a whole number when it holds only digits, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_DIGITS), c.try_cast(type_name))


def account_number(c: Column | str = "accID") -> Column:
    return whole_number(c, "bigint")


def is_trade(acct: Column, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """True for creditor and debtor accounts; NULL for a NULL account number."""
    return acct.isin(*rules.trade_accounts)


def is_vat_account(acct: Column, rules: LedgerRules = DEFAULT_RULES) -> Column:
    return acct.between(rules.vat_low, rules.vat_high)


def is_base_account(acct: Column, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """Cost, revenue and balance accounts: below the gap account, or above the VAT
    range and not a trade account."""
    return (acct < rules.base_below) | ((acct > rules.vat_high) & ~is_trade(acct, rules))

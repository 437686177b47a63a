"""Signed amounts of ledger lines and exact cent rounding.

A line's ``saldo`` is its amount signed so that a normal booking is positive
and a reversal (credit note) negative, whatever side the line is posted on:

=========  =========  ======  =======
Journal    Account    Debit   Credit
=========  =========  ======  =======
purchase   trade      -       +
purchase   other      +       -
sales/memo trade      +       -
sales/memo other      -       +
=========  =========  ======  =======

Any other side, journal or a missing account number gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatlens.functions.accounts import is_trade
from vatlens.rules import DEFAULT_RULES, LedgerRules
from vatlens.schemas import MONEY


def saldo(acct: Column, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """Signed local amount by journal, account class and side (table above)."""
    jrn, side, amnt = F.col("jrnTp"), F.col("amntTp"), F.col("amnt")
    purchase = jrn == rules.purchase
    sales_or_memo = jrn.isin(rules.sales, rules.memo)
    trade = is_trade(acct, rules)
    debit, credit = side == rules.debit, side == rules.credit
    positive = (
        (purchase & trade & credit)
        | (purchase & ~trade & debit)
        | (sales_or_memo & trade & debit)
        | (sales_or_memo & ~trade & credit)
    )
    negative = (
        (purchase & trade & debit)
        | (purchase & ~trade & credit)
        | (sales_or_memo & trade & credit)
        | (sales_or_memo & ~trade & debit)
    )
    return F.when(positive, amnt).when(negative, -amnt).otherwise(F.lit(0)).cast(MONEY)


def saldo_vat(signed: Column, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """VAT amount with the sign of the line's saldo; 0 unless the VAT side is D or C.

    The VAT side only gates the value: its direction is not used, and a zero
    saldo takes the negative branch."""
    vat = F.coalesce(F.col("vatAmnt"), F.lit(0).cast(MONEY))
    sided = F.col("vatAmntTp").isin(rules.debit, rules.credit)
    return F.when(sided & (signed <= 0), -vat).when(sided, vat).otherwise(F.lit(0)).cast(MONEY)


def saldo_fx(signed: Column) -> Column:
    """Foreign-currency amount with the sign of the line's saldo."""
    cur = F.coalesce(F.col("curAmnt"), F.lit(0).cast(MONEY))
    return F.when(signed <= 0, -cur).otherwise(cur).cast(MONEY)


def saldo_vat_fx(vat: Column, fx: Column, signed: Column) -> Column:
    """VAT converted at the line's implied exchange rate, as a double; NULL for a zero saldo."""
    as_double = [c.cast("double") for c in (vat, fx, signed)]
    return F.when(signed != 0, as_double[0] * F.abs(as_double[1] / as_double[2]))


def _cents(c: Column) -> Column:
    return (c * F.lit(100)).cast("decimal(38,0)")


def exact_fx_vat(vat: Column, fx: Column, signed: Column) -> Column:
    """``vat * |fx| / |signed|`` rounded half away from zero to a cent, computed in
    whole cents so no binary fraction is involved; NULL for a zero saldo."""
    n = F.abs(_cents(vat) * _cents(fx))
    d = F.abs(_cents(signed))
    whole = F.call_function("div", n * 2 + d, d * 2)
    signed_cents = F.when(vat < 0, -whole).otherwise(whole)
    return F.when(signed != 0, (signed_cents.cast("decimal(38,0)") / F.lit(100)).cast("decimal(28,2)"))


def round_half_away(c: Column, scale: int = 2, type_name: str = "decimal(28,2)") -> Column:
    """Decimal rounding, half away from zero, to a fixed result type."""
    return F.round(c, scale).cast(type_name)


def side_sum(amount: Column | str, side: str, side_col: str = "amntTp", zero: bool = False) -> Column:
    """Sum of ``amount`` over rows whose side is exactly ``side``; NULL (or 0) when none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    total = F.sum(F.when(F.col(side_col) == side, amount))
    return F.coalesce(total, F.lit(0)) if zero else total

"""Booking rules of the VAT report: which accounts and journals mean what.

The defaults are the chart-of-accounts conventions the report was written for.
They live in one immutable object so that a ledger with another chart can be
reported by passing different rules rather than by editing code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LedgerRules:
    # Columns that together identify a booking. Add the journal (``jrnID``) for a ledger whose
    # journals reuse each other's numbers; the columns are never null.
    booking_key: tuple[str, ...] = ("nr",)
    # Creditor and debtor accounts that carry an invoice's total.
    trade_accounts: tuple[int, ...] = (16000, 16001, 36000, 36001, 38360)
    # VAT accounts: inclusive range of account numbers.
    vat_low: int = 15000
    vat_high: int = 15999
    # Accounts below this number (exclusive) are cost, revenue or balance lines;
    # the number itself belongs to no class.
    base_below: int = 14999
    # Journal types of invoices and of memo bookings.
    purchase: str = "P"
    sales: str = "S"
    memo: str = "M"
    # Payment journal type, used to match payments with invoices.
    bank: str = "B"
    # Debit and credit side codes.
    debit: str = "D"
    credit: str = "C"

    @property
    def invoice_journals(self) -> tuple[str, str]:
        return (self.purchase, self.sales)

    @property
    def report_journals(self) -> tuple[str, str, str]:
        return (self.purchase, self.sales, self.memo)


DEFAULT_RULES = LedgerRules()

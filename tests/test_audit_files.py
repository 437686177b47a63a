"""Import of XML audit files, and pseudonymised copies."""

from __future__ import annotations

import gzip
import os
from decimal import Decimal

import pytest

from tests.oracle import bag
from vatlens.plans import ledger_jobs, sharing
from vatlens.schemas import TABLES
from vatlens.sources.snapshot import  read_table

# A made-up audit file: two lines in one booking, text with outer white space, a null and an empty element.
FILE = """<?xml version="1.0" encoding="UTF-8"?>
<auditfile xmlns="urn:made-up"><remark>not a column</remark>
<company_header><mainCompanyIdent>1</mainCompanyIdent><mainCompanyName>A &amp; B</mainCompanyName><fiscalYear>2025</fiscalYear></company_header>
<journal><jrnID>70</jrnID><jrnTp>S</jrnTp><desc> Verkoop </desc>
<transaction><nr>007</nr><periodNumber>3</periodNumber><trDt>2025-03-01</trDt>
<trLine><transNr>1</transNr><amnt>1234567890123456.78</amnt><vat><vatID></vatID><vatPerc>21.00</vatPerc></vat></trLine>
<trLine><transNr>2</transNr><amnt>5</amnt><currency><curCode>USD</curCode></currency></trLine></transaction>
<transaction><nr>8</nr><trLine><transNr>3</transNr></trLine></transaction></journal></auditfile>"""


def test_shared_copy_reports_the_same_without_names(spark, data_dir, scratch):
    folder, copy = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "copy")
    sharing.write_shareable_snapshot(spark, folder, copy, "a made-up secret")
    for job in (ledger_jobs.vat_return_summary, ledger_jobs.gross_balance_check, ledger_jobs.report_amounts):
        drop = "DocumentID"
        assert bag(job(spark, copy).drop(drop).collect()) == bag(job(spark, folder).drop(drop).collect())
    assert ledger_jobs.company_profile(spark, copy).count() == ledger_jobs.company_profile(spark, folder).count()
    for table in TABLES:
        before, after = read_table(spark, folder, table), read_table(spark, copy, table)
        assert before.schema == after.schema and before.count() == after.count()
        for c in sharing.PERSONAL.get(table, []) + sharing.TAX_NUMBERS.get(table, []):
            old, new = ({r[0] for r in t.select(c).distinct().collect()} - {None} for t in (before, after))
            assert len(old) == len(new) and not old & new

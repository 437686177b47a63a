"""VAT reporting and ledger analytics on Apache Spark.

See the README for the packages and how to run the jobs.
"""

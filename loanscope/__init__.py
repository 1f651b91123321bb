"""loanscope: lending data quality, servicing, ledger and portfolio analytics on Spark.

The package is a set of DataFrame-to-DataFrame operators (``loanscope.operators``),
table readers and writers (``loanscope.sources``), reusable column expressions
(``loanscope.functions``), whole jobs over a folder of tables
(``loanscope.plans``) and incremental versions of the gate and of payment
servicing (``loanscope.streaming``).
"""

__version__ = "0.1.0"

"""landfall: audited full loads of master-data tables, built on Spark DataFrames.

The library lands a source table as a run-stamped pipe-delimited snapshot, loads
that snapshot against a typed schema, replaces the warehouse target only after the
row counts agree, and keeps an append-only run ledger.  Around that job it offers
the reports a data team needs to run it: change-capture history, ledger and
landing-area audits, source/target reconciliation, data-quality profiles and
streaming versions of the incremental pieces.

Sub-packages:

* ``functions``  - column expressions (text load rule, temporal text, snapshot dialect)
* ``sources``    - readers and writers (JDBC, delimited snapshots, landed lines)
* ``operators``  - DataFrame -> DataFrame building blocks (ledger, versions, graphs, ...)
* ``plans``      - the jobs and reports, each a function of (spark, table folder)
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

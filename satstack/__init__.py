"""satstack: bitcoin ledger and personal-finance analytics on Spark.

The package turns exchange, wallet and brokerage exports, landed API
responses and bank/brokerage exports into one priced bitcoin ledger and the
reports built on it (daily snapshots, KPIs, capital gains, cash flow, net
worth, data quality).  Every job is a lazy DataFrame plan; only the
``streaming`` and ``sources.storage`` modules touch storage.

Layout:

* ``functions``  - Column builders (time rounding, money parsing, rules).
* ``sources``    - Readers for stored tables and landed payloads, and sinks.
* ``operators``  - Reusable relational building blocks (as-of join, FIFO
  matching, date spines, debit/credit pairing, latest-edit overlay).
* ``plans``      - Domain jobs: ledger, prices, rewards, snapshots, metrics,
  banking, investments, net worth, edits, quality, tax.
* ``streaming``  - Restartable incremental ingestion with ``foreachBatch``.
* ``jobs``       - One ``(spark, data_dir)`` entry point per published table.
"""

__version__ = "0.1.0"

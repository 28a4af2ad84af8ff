"""ledgerlink: request/response correlation for payment postings on Apache Spark.

Posting requests are re-keyed by booking id, remembered as pending, and matched
once to the booking response that answers them; confirmations, orphans, pending
requests, dead letters, store change feeds and audit trails are ordinary
DataFrames. Batch jobs live in ``ledgerlink.plans``, streaming jobs in
``ledgerlink.streaming``.
"""

__version__ = "0.1.0"

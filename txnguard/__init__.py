"""txnguard: ingestion and data-quality jobs for bank-transaction events on Spark.

Land topic messages, clean inbound batches, apply ordered validation and
duplicate rules, split accepted from rejected rows with reasons, check payloads
against a strict contract, publish keyed messages, and generate repeatable test
data with injected faults, all as DataFrame and Structured Streaming plans.
"""

__version__ = "0.1.0"

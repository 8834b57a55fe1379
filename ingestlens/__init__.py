"""ingestlens: reporting jobs for a data-ingestion service, written for Spark.

The package turns the operational tables of an ingestion service (tasks,
data sources, a label dictionary, a ledger of reporting periods, customer
registrations, search keywords and scheduler logs) into dashboard tables:
labelled period counts, volume series and their change, headline figures,
customer growth, data-quality checks and a few streaming and learned views.

Every operator is a DataFrame-in, DataFrame-out function built from Spark's
own expressions.  Publishing (replacing report slices, upserts, ledger
updates) lives in :mod:`ingestlens.plans`; the catalogue of ready-made jobs in
:mod:`ingestlens.plans.jobs`.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

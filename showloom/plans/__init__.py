"""ETL pipeline stages for the catalogue.

CSV records are staged (``ingest``), normalized into the nine warehouse tables (``normalize``),
used to build materialized views (``views``) and exported as CSV files or database tables
(``delivery``). ``end_to_end`` runs the stages in that order.
"""

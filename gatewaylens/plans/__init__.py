"""Jobs composed from the operators: ingest, report pass and ad-hoc SQL."""

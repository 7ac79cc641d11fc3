"""End-to-end jobs composed from the operators: ingest, reports, fare and duration models."""

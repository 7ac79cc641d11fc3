"""DataFrame -> DataFrame operators: ingest, zones, spatial joins, reports, timelines, models."""

"""Multi-step lake jobs: ingest, refresh, catalog, layout comparison and gated or de-duplicated ingest."""

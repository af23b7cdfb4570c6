"""DataFrame-to-DataFrame operators reused by the dashboard, reports and ingest."""

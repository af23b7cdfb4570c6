"""Query plans: the dashboard, the SQL reports, audits, run parameters and ingest."""

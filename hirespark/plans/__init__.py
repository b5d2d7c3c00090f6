"""End-to-end jobs: reports, audits, loads, batch ingest, backup and restore."""

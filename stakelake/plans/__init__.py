"""End-to-end jobs: lake ingest, mart builds, dashboard refreshes, and table-level entry points."""

"""End-to-end jobs: exports, daily runs, backfills and reports."""

"""The jobs: ingest, normalisation, integrity, reports and pipelines."""

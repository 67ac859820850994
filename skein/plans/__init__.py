"""Composed jobs: cleaning, scheduled batch runs, ingestion and maintenance."""

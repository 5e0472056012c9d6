"""Ingest, clean and summarize the death register."""

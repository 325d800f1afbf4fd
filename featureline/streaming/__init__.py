"""Structured Streaming jobs: landing-file ingestion, validation, de-duplication and
pairing of the series as streams, and scoring with a frozen scaling model."""

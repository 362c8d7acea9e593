"""Structured Streaming jobs: bronze ingestion, raw landing, silver, sessions
and live metrics. Each job is checkpointed and resumes where it stopped."""

"""Structured Streaming jobs: file-driven ingest, running weekly counts and
reports refreshed after every micro-batch."""

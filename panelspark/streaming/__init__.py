"""Structured Streaming jobs: idempotent upserts and tallies of re-delivered extracts."""

"""Structured Streaming jobs that read landing folders, and helpers to replay stored feeds."""

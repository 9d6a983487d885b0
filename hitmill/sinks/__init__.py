"""Idempotent writers that are safe under task retries and job reruns."""

"""Idempotent batch jobs. Each takes an input and an output directory."""

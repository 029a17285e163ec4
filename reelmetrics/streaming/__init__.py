"""Structured Streaming jobs for the live event feeds. Shared utilities are in :mod:`.job`."""

"""Iterative algorithms on the user-movie rating graph."""

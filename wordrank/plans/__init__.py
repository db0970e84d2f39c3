"""Runnable plans: the top-words program, its three jobs, their tolerant variants and the batch queries."""

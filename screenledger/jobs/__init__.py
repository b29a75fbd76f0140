"""Restartable batch jobs that maintain persisted tables."""

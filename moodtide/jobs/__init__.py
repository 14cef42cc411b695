"""Restartable batch jobs that modify stored tables."""

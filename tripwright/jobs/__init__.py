"""Restartable batch jobs that write directories and tables."""

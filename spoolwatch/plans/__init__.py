"""Batch jobs that read and write tables. Each job takes its table paths as arguments."""

"""Spark runtime utilities for all jobs: session configuration, shared storage, sizing and concurrency."""

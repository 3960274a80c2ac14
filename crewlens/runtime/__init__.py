"""Cluster utilities for all jobs: shared storage, lineage truncation and skew handling."""

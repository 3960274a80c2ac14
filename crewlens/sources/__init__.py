"""Readers and writers: input tables, landed pages, label files, the store and exports."""

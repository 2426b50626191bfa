"""Batch jobs that read an input and write to an output folder or a store."""

"""Batch jobs that load and maintain the event log and the warehouse. Each is safe to rerun."""

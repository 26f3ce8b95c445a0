"""Storage access for the landed inputs, event log, warehouse and scratch space."""

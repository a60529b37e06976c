"""Stateful plans over storage: catalog lifecycle, versioned tables with
history and time travel, and refreshable materialized views."""

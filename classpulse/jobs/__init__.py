"""Batch jobs that write to tables and topics and are safe to rerun."""

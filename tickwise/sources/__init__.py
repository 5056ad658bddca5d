"""Readers for topic tables and streams, and folder sinks with idempotent batch writes."""

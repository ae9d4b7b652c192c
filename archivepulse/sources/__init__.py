"""Readers with declared schemas, durable table stores and text/JSON sinks."""

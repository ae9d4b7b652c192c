"""Incremental jobs over the upload log read as an append-only stream."""

"""Structured Streaming jobs over the three post streams.

Records arrive with a binary JSON payload.  They are decoded against the
declared raw schemas, cleaned with the batch rules and appended once per key
to per-entity tables; monitoring jobs count arrivals and set malformed
payloads aside; a popularity job aggregates posters over arrival-time windows.
"""

"""Ingest and monitor incoming statements with Structured Streaming.

Statements can arrive weeks late and installments a year late, so no stream uses a watermark. Late
data is never dropped, and results do not depend on batch size, arrival order or restarts.
"""

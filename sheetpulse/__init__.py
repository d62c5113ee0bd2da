"""Turn repeated snapshots of hand-edited spreadsheets into clean tables and alerts.

Landed sheet responses are cleaned into typed daily series and summaries; the
newest snapshot and every distinct revision are kept; counts that rose above
what was already announced become alerts, held back in suspicious bursts,
rendered as messages and routed to delivery channels. Everything runs as
Spark DataFrame jobs, in batch or with Structured Streaming.
"""

"""DataFrame operators of the pipeline; each works on batch and streaming frames.

``ingest``    broker envelope -> bronze rows, and the rejected messages.
``joins``     size-checked joins against small reference tables.
``windows``   event-time window statistics and dimension enrichment.
``alerts``    latest window per vehicle, the alert upsert and its change feed.
``rules``     route geofence, threshold classification and window escalation.
``sequences`` per-vehicle "previous value" scans that stay balanced on hot keys.
"""

"""fleetlens: vehicle telemetry analytics on Spark.

Broker messages are parsed into a bronze table, folded into one-minute
event-time windows (silver) and kept as one current alert per vehicle
(gold), with dashboard reports and data-quality audits on top.  Every
transformation is a plain DataFrame function, shared by batch jobs and
Structured Streaming pipelines.
"""

__all__ = ["schemas"]

"""Sources, sinks and table management.

``tables``    reads a folder of ``<name>.parquet`` tables, batch or stream.
``workspace`` places run folders under the session's checkpoint directory.
``envelope``  encodes events back into broker messages.
``dimension`` loads and checks the vehicle dimension.
``layers``    creates the layer databases and enforces table schemas.
``sinks``     partitioned writes and compaction.
"""

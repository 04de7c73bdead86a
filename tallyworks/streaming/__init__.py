"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, so late rows are never dropped. Event history is kept in stored
tables rather than in executor state, and each micro-batch of events reads only the date
partitions it affects. Results do not depend on batch boundaries or restarts.
"""

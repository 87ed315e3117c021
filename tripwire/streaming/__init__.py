"""Structured Streaming versions of the detectors, landing jobs and the
machinery to run a stream to the end of its input and resume it.

Streams read the same records as the batch jobs (a Kafka subscription in
production, or files of landed records), apply watermarks, and write through
checkpointed sinks so a restarted job neither loses nor repeats rows.
"""

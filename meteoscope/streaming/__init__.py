"""Structured Streaming versions of ingestion and monitoring.

Raw reading files land in a folder; each job reads them as a stream and
keeps its result current in a sink folder, with a checkpoint folder that
makes a restart resume without losing or repeating lines.
"""

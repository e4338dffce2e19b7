"""Structured Streaming jobs over landed files.

Each job reads a folder (or glob) of landed files with a declared schema,
checkpoints its progress and state under a checkpoint folder, and can be
stopped and restarted at any time: the file source replays only what was not
committed, and the sinks are exactly-once (the file sink's commit log, or
a log of changed rows keyed by batch id).
"""

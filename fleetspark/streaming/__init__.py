"""Structured Streaming jobs. Each reads a table as a stream of files,
checkpoints its progress in the shared output folder and writes with an
exactly-once sink, so a stopped job restarts without losing or repeating
rows. ``availableNow`` processes what has arrived and stops."""

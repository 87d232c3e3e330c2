"""Structured Streaming jobs over a directory of incoming case files.

Cases are reported months after the event, so no job uses a watermark and late data is never dropped. State is
keyed by day or category, never by case, so it does not grow with the number of cases. Every sink is
idempotent, which gives exactly-once semantics when restarting from a checkpoint.
"""

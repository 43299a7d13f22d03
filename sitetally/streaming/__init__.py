"""Streaming jobs that update tables incrementally as source files arrive.

Gate events can arrive weeks late and must never be dropped, so a watermark cannot bound the state
store. Instead, these jobs keep their state in their output tables, and each micro-batch reads
and rewrites only the affected partitions.
"""

"""Structured Streaming jobs that incrementally update tables as records and documents arrive.

Source data can arrive weeks late and out of order, and no row may be dropped, so no job sets a
watermark. Results are independent of micro-batch boundaries.
"""

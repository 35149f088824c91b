"""Structured Streaming jobs that update tables incrementally.

Out-of-order and arbitrarily late rows must still be processed, so no job uses a watermark to evict
state. Each job merges its micro-batches into tables whose contents are independent of batch
boundaries.
"""

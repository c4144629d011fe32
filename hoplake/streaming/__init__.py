"""Structured Streaming implementations of the lake's jobs.

No job uses a watermark, because late data must never be dropped. Each job can be stopped at any
point and resumed from its checkpoint, and produces the same tables regardless of batch boundaries.
"""

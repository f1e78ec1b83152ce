"""Structured Streaming jobs that keep a store up to date.

The jobs never drop late data, so they set no watermark. Their results do not depend on arrival order,
micro-batch boundaries or restarts.
"""

"""Structured Streaming jobs. They accept out-of-order and arbitrarily late data, so they use no watermarks.

Each function here returns a :class:`~milepost.streaming.jobs.StreamJob`, which can be stopped and
restarted at any point without losing or duplicating rows.
"""

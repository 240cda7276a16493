"""Structured Streaming jobs that incrementally update stored tables as source rows arrive.

Late data is never dropped, so results do not depend on arrival order or micro-batch boundaries.
Restarting a job from its checkpoint neither loses nor duplicates data.
"""

"""Structured Streaming jobs that keep tables current between nightly refreshes.

Each job stores its checkpoint in its warehouse and resumes from it when restarted on the same
warehouse. No job uses a watermark, so late-arriving bars are always processed.
"""

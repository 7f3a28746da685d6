"""Structured Streaming jobs: the sensor feed and crash reports arriving over time.

Each job's final table equals its batch counterpart over the whole input, is
updated by late and re-delivered rows, and survives a stop and restart from
its checkpoint: every micro-batch's effect is idempotent, so a batch replayed
after a failure rewrites the same rows.
"""

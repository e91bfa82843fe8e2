"""Structured Streaming jobs that keep gold and current tables up to date
from arriving files, surviving restarts through their checkpoints."""

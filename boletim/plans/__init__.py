"""Runnable jobs over a folder of raw tables, and the layer-building steps
(bronze, silver, gold, warehouse, full refresh)."""

"""Structured Streaming jobs.

No job uses a watermark, because leads and documents can arrive arbitrarily late and must not be
dropped. Writes are incremental, so their size does not grow with the table. Each job produces the
same final table regardless of arrival order, batching and restarts.
"""

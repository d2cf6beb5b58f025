"""Structured Streaming jobs.

These jobs do not use watermarks, because payloads and stored rows must be processed however late
they arrive. Data that would otherwise be unbounded streaming state is stored in Parquet tables, and
each micro-batch reads only the months and locations it affects.
"""

"""Batch jobs that combine operators with I/O, quarantine and reporting.

The caller specifies all inputs and outputs. A failed job can be safely rerun unchanged.
"""

"""Structured Streaming jobs that incrementally update league tables.

Rows can arrive weeks late, out of order or duplicated, and none may be lost. These jobs therefore use
no watermarks: state is retained for one season, and each season needs a new directory.
"""

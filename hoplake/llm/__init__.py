"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator treats null text as empty, processes duplicate rows
independently, returns no rows for empty input, passes other columns through unchanged, and
overwrites any input column with the same name as one of its output columns.
"""

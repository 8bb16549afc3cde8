"""Structured Streaming jobs that incrementally update stored tables.

Corrections arrive weeks late and must still be applied, so state cannot be expired with a watermark.
History is therefore kept in stored tables, and keyed state is limited to one raw daily series per
plant. Each micro-batch looks up the affected keys, runs the same operators as the batch jobs, and
upserts the changed rows.
"""

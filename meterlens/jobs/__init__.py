"""Batch jobs. Each writes its outputs and reports under the given directory and is safe to rerun."""

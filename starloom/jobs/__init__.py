"""Batch jobs: entry points that read inputs, apply the plans and write the results. Each is safe to rerun."""

"""Batch jobs. Each reads its inputs, updates a workspace, and is safe to rerun."""

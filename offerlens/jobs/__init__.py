"""Batch jobs that take storage paths, write their results and are safe to rerun."""

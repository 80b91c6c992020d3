"""Structured Streaming jobs with checkpointed state and an idempotent changelog sink."""

from . import changelog, jobs

__all__ = ["changelog", "jobs"]

"""DataFrame-in, DataFrame-out operators; each takes column names and never collects."""

from . import align, compare, graph, profile, quality, stats, text

__all__ = ["align", "compare", "graph", "profile", "quality", "stats", "text"]

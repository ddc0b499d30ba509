"""DataFrame-to-DataFrame operators: model, analyses, result shaping, checks, ranking."""

from landflow.operators import analyses, model, ordering, quality, results

__all__ = ["analyses", "model", "ordering", "quality", "results"]

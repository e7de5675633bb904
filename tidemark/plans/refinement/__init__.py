"""Iterative refinement of 1-D points toward their nearest anchor and the global mean."""

"""Streaming use of fitted models: scoring subjects as their rows arrive."""

from .scoring import score_stream

__all__ = ["score_stream"]

"""Scalar column functions and table constants; see :mod:`keelson.functions.scalar`."""

from keelson.functions import scalar

__all__ = ["scalar"]

"""Fitted models and the distributed trainers that produce them."""

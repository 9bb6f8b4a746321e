"""Batch scoring: validate requests, then apply the saved models."""

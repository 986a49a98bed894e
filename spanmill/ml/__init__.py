"""Distributed model training and inference."""

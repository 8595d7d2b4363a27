"""Approximate queries based on data sketches and models."""

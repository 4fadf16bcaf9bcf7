"""Shared test utilities: synthetic data builders, reference implementations and assertions."""

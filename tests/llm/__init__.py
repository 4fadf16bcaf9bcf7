"""Tests for the training-data operators. All texts and vectors they generate are synthetic."""

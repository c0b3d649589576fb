"""Approximate statistics from mergeable sketches whose size is bounded regardless of input size."""

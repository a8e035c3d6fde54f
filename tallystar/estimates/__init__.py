"""Sketches, samples, survey weights and other estimates with documented error bounds."""

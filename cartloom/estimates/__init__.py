"""Sketch- and sampling-based approximations for queries that are too expensive to compute exactly."""

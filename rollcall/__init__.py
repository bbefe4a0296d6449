"""Rollcall: current customer state, counts and history from a stream of full-profile events.

See ``rollcall.streaming.layers.Layers`` for the end-to-end pipeline, or ``rollcall.plans`` for individual jobs.
"""

__version__ = "0.1.0"

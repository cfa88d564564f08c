"""Accident hotspot detection and spatiotemporal proximity analysis."""

"""Readers and writers at the edges: raw feeds, the landing zone and API pages."""

"""Modelled layers, marts, reports, profiles and end-to-end jobs."""

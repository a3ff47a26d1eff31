"""Composed jobs: the per-series modelling chain and the fleet, site and ingest jobs."""

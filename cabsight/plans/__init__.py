"""Whole jobs: reads, operators and writes composed into runnable plans."""

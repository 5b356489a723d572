"""Cleaning, version tracking and profiling of staged documents."""

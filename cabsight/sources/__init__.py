"""Readers and writers at the edges of the jobs: tables, files and the topic."""

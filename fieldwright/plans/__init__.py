"""Batch jobs: each reads an input folder and commits its changes to a target."""

"""Whole jobs assembled from the operators, and their named entry points.

``usagelens.plans.jobs`` holds one function per named job, each taking a
Spark session and the folder holding the project's tables.
"""

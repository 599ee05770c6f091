"""Structured Streaming jobs: feeds read as streams of arriving landing files.

Each job reads a folder where every file is one arriving unit (a sales file,
a customer load, a product snapshot), keeps its progress in a checkpoint so
a stopped job resumes where it left off, and runs until it has caught up
(``availableNow``), which suits scheduled runs; the same query runs
continuously with another trigger.
"""

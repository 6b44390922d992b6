"""Preparing, profiling and scoring labelled mail and message corpora on Spark."""

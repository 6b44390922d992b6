"""Readers and writers: landing-area files, dataset folders, CSV exports, file-system lookups."""

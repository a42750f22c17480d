"""Structured Streaming versions of cleaning, quarantine, scoring and landing counts.

Feeds are read as file streams (a landing folder, or a glob naming files);
every query keeps its progress in a checkpoint folder so a stop and restart
neither loses nor repeats a row.
"""

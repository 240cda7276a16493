"""Registration and program history by term, and retention forecasts for the student feed.

A term code is a year followed by 10 (spring), 20 (summer) or 30 (autumn); codes compare as strings.
Registrations are first aggregated to one row per person and term. A person's row count is then
bounded by the number of terms, so per-person window partitions stay small even for a skewed key
with a million registrations.
"""

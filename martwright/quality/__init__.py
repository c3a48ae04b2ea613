"""Profiles of the raw exports, and audits of the data that cleaning drops, imputes or obscures."""

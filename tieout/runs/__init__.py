"""Orchestration of audit runs across a catalogue of datasets."""

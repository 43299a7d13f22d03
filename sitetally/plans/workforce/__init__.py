"""Orchestration of the gate and watch jobs as a single morning pipeline."""

"""Refresh individual loads on independent schedules."""

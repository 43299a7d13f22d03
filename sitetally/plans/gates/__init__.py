"""Attendance pipelines that derive shifts, stays and daily reports from the turnstile log."""

"""Resumable streaming jobs: text load, mirror status and hourly search volume."""

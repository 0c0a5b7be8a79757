"""Streaming jobs that apply request and change streams with restartable progress."""

"""Incremental jobs that update their results as files arrive and resume from saved progress."""

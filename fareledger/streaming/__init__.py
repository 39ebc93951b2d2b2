"""Restartable streaming jobs that update results incrementally as files arrive."""

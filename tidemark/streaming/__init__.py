"""Building blocks for restartable streaming jobs: base class, persisted tables and state."""

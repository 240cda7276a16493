"""Job history, and the organisation and supervisor hierarchies associated with jobs."""

"""Read-only reports over silver, the snapshots and the change feed."""

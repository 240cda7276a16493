"""Identity resolution: link the ids and records that belong to the same person."""

"""What every job needs from its session: shared working space, threads and constant tables."""

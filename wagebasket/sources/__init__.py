"""Source table readers, derived table storage and the shared working directory."""

"""Loading the feeds into a store."""

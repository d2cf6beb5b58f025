"""Store reads, reconciliation and maintenance."""

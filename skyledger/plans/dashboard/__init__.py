"""Dashboard metrics, filters and charts."""

"""Feed extraction, parsing, cleaning and health reports."""

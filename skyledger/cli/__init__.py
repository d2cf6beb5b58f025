"""Command-line interface. Run `python -m skyledger --help` to list the commands."""

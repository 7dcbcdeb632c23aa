"""Read-only reports on leads, their documents and past runs."""

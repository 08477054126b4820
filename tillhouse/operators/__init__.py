"""DataFrame operators shared by batch loads, streaming jobs and reports."""

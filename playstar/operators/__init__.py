"""DataFrame-to-DataFrame operators the jobs and reports are built from."""

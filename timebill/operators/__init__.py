"""DataFrame-to-DataFrame steps of the posting and sync jobs."""

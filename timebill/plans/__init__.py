"""Whole jobs: the posting plan, its sinks, and the registered job entry points."""

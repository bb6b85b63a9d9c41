"""DataFrame -> DataFrame operators: staging, dimensions, facts, marts, checks and reports."""

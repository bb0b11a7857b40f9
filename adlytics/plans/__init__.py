"""Logical plans: staging and facts, dimensions, reports, campaign
attribution, data checks, incremental merges and the full build."""

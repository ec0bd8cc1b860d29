"""DataFrame operators of the monitoring jobs: validation, tagging, reporting once, digests, ordering."""
